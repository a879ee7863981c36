SELECT terminal_id, date_trunc('hour', txn_ts) AS hour_start, count(*) AS txn_count,
    coalesce(sum(amount_cents), 0)::BIGINT AS net_cents,
    count(*) FILTER (status = 'E' OR error_code IS NOT NULL) AS error_count,
    count(*) FILTER (download_ts > txn_ts + INTERVAL 24 HOUR) AS late_count
FROM card_txns
WHERE terminal_id IS NOT NULL AND txn_ts IS NOT NULL
GROUP BY ALL
