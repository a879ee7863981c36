WITH versions AS (
    SELECT txn_id, count(*) AS versions FROM (SELECT DISTINCT * FROM txn_feed) GROUP BY txn_id
), screened AS (
    SELECT download_ts::DATE AS download_date, amount_cents,
        CASE
            WHEN txn_id IS NULL THEN 'null_id'
            WHEN txn_id IN (SELECT txn_id FROM card_txns) THEN 'already_loaded'
            WHEN versions > 1 THEN 'conflict'
            WHEN row_number() OVER (PARTITION BY txn_id) = 1 THEN 'new'
            ELSE 'copy'
        END AS verdict
    FROM txn_feed LEFT JOIN versions USING (txn_id)
)
SELECT download_date, verdict, count(*) AS row_count,
    coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM screened
GROUP BY ALL
