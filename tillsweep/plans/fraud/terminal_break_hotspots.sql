WITH first_raises AS (
    SELECT prev.terminal_id AS clean_at
    FROM ${card_sequence}
    WHERE jump_cents > 0
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY position) = 1
)
SELECT terminal_id, count(*) AS txn_count, count(*) FILTER (jump_cents > 0) AS raise_count,
    count(DISTINCT card_id) FILTER (jump_cents > 0) AS raised_cards,
    sum(greatest(jump_cents, 0))::BIGINT AS gained_cents, raise_count / txn_count AS raise_rate,
    (SELECT count(*) FROM first_raises WHERE clean_at = terminal_id) AS last_clean_cards
FROM ${card_sequence}
WHERE terminal_id IS NOT NULL
GROUP BY terminal_id
