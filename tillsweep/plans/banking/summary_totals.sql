SELECT day::DATE AS report_date, coalesce(record_count, 0) AS record_count,
    coalesce(credit_cents, 0) AS credit_cents, coalesce(debit_cents, 0) AS debit_cents
FROM generate_series(DATE '2023-12-01', DATE '2024-02-28', INTERVAL 1 DAY) days (day)
LEFT JOIN ${daily_control_totals} ON business_date = day
