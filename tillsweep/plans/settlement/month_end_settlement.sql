WITH backlog AS ${ingest_append}, run AS (
    SELECT DATE '2024-02-29' AS business_date EXCEPT SELECT start_ts::DATE FROM run_log
)
SELECT merchant_id, txn_count, total_cents, outcome, lodgement_nr FROM ${payouts_of_day}
