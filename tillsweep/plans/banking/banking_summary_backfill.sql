SELECT report_date, strftime(report_date, 'DailyBankingSummary_%d%m%Y_TST.dat') AS report_name,
    record_count + 13 AS line_count,
    printf(
        '%-63s%12s  %12s', 'BALANCE TOTAL',
        (SELECT ${dollar_text} FROM (SELECT debit_cents AS cents)),
        (SELECT ${dollar_text} FROM (SELECT credit_cents AS cents))
    ) AS total_line
FROM ${summary_totals}
