WITH arrivals AS (
    SELECT *, coalesce(CASE WHEN is_new THEN download_ts END, '-infinity') AS loadable_from
    FROM ${ingest_new_transactions}
), first_day AS (
    WITH day AS (SELECT DATE '2024-02-27' AS business_date),
        earlier_payments AS (SELECT business_date, 0::BIGINT AS merchant_id FROM day LIMIT 0)
    FROM ${next_day_payments}
), second_day AS (
    WITH day AS (SELECT DATE '2024-02-28' AS business_date), earlier_payments AS (FROM first_day)
    FROM ${next_day_payments}
), third_day AS (
    WITH day AS (SELECT DATE '2024-02-29' AS business_date), earlier_payments AS (FROM second_day)
    FROM ${next_day_payments}
)
SELECT business_date, merchant_id, total_cents AS amount_cents, txn_count, lodgement_nr
FROM third_day
