SELECT strftime(created_ts, 'DS_%d%m%Y_TST.dat') AS file_name,
    1 + row_number() OVER (
        PARTITION BY created_ts::DATE
        ORDER BY lodgement_nr, tran_code, bsb, lpad(account_nr, 9, '0'), amount_cents
    ) AS line_no,
    bsb, lpad(account_nr, 9, '0') AS account_nr, tran_code, amount_cents, lodgement_nr
FROM ledger_entries
WHERE created_ts::DATE IN (SELECT business_date FROM ${sound_days})
