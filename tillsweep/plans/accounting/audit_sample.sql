WITH population AS (
    SELECT txn_id, lodgement_nr, amount_cents,
        (sum(amount_cents) OVER (ORDER BY txn_id))::BIGINT AS running_cents
    FROM card_txns
    WHERE lodgement_nr IS NOT NULL AND amount_cents > 0
), points AS (
    SELECT unnest(generate_series(50000, max(running_cents), 100000)) AS point FROM population
)
SELECT population.*, count(*) AS hits
FROM points ASOF JOIN population ON point <= running_cents
GROUP BY ALL
