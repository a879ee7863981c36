WITH purchases AS (
    SELECT *, epoch(txn_ts - lag(txn_ts) OVER (PARTITION BY card_id ORDER BY txn_ts)) AS gap_s
    FROM card_txns
    WHERE amount_cents > 0 AND card_id IS NOT NULL AND txn_ts IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (gap_s > 600) OVER (PARTITION BY card_id ORDER BY txn_ts) AS run
    FROM purchases
)
SELECT card_id, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(*) AS txn_count,
    sum(amount_cents)::BIGINT AS spent_cents, count(DISTINCT terminal_id) AS terminal_count
FROM runs
GROUP BY card_id, run
HAVING txn_count >= 5
