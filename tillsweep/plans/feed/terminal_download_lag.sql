WITH lags AS (
    SELECT terminal_id, floor(epoch(download_ts - txn_ts))::BIGINT AS lag_s
    FROM card_txns
    WHERE terminal_id IS NOT NULL AND lag_s IS NOT NULL
)
SELECT terminal_id, count(*) AS txn_count, avg(lag_s) AS mean_lag_s,
    list(lag_s ORDER BY lag_s)[ceil(count(*) * 0.50)::BIGINT] AS median_lag_s,
    list(lag_s ORDER BY lag_s)[ceil(count(*) * 0.95)::BIGINT] AS p95_lag_s,
    max(lag_s) AS max_lag_s,
    count(*) FILTER (lag_s > 86400) AS late_count, count(*) FILTER (lag_s < 0) AS negative_count
FROM lags
GROUP BY terminal_id
