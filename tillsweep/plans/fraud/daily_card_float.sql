WITH balances AS (
    SELECT day::DATE AS business_date, new_cents, day::DATE - txn_ts::DATE > 30 AS dormant
    FROM generate_series(DATE '2023-12-01', DATE '2024-02-28', INTERVAL 1 DAY) days (day)
    LEFT JOIN (FROM card_txns WHERE card_id IS NOT NULL AND new_cents IS NOT NULL)
        ON txn_ts::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, card_id ORDER BY txn_ts DESC, txn_id DESC) = 1
)
SELECT business_date, count(new_cents) AS card_count,
    coalesce(sum(new_cents), 0)::BIGINT AS float_cents, count(*) FILTER (dormant) AS dormant_cards,
    coalesce(sum(new_cents) FILTER (dormant), 0)::BIGINT AS dormant_cents
FROM balances
GROUP BY business_date
