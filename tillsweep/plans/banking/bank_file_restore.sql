SELECT business_date, strftime(business_date, 'DS_%d%m%Y_TST.dat') AS file_name,
    'restored' AS outcome, record_count::BIGINT AS detail_count,
    credit_cents::BIGINT AS credit_cents, true AS is_valid
FROM ${sound_days}
WHERE business_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-28'
