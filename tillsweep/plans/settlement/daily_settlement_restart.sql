WITH backlog AS ${ingest_append}, run AS (
    SELECT DATE '2024-02-28' AS business_date
    EXCEPT SELECT start_ts::DATE FROM run_log WHERE outcome = 'SUCCESS'
)
SELECT merchant_id, total_cents AS amount_cents, txn_count AS stamped_rows,
    total_cents AS stamped_cents, 1::BIGINT AS bank_lines
FROM ${payouts_of_day}
WHERE lodgement_nr IS NOT NULL
