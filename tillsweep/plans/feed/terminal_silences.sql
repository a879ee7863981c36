WITH spells AS (
    SELECT terminal_id, download_ts AS silent_from,
        lead(download_ts) OVER (PARTITION BY terminal_id ORDER BY download_ts) AS silent_until,
        epoch(coalesce(silent_until, TIMESTAMP '2024-02-28 18:00') - silent_from) AS length_s
    FROM card_txns
    WHERE download_ts <= TIMESTAMP '2024-02-28 18:00'
)
SELECT terminal_id, merchant_id, silent_from, silent_until,
    floor(length_s / 86400)::BIGINT AS silent_days
FROM spells JOIN terminals USING (terminal_id)
WHERE length_s > 604800
