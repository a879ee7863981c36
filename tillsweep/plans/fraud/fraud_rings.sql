WITH RECURSIVE links AS (
    SELECT card_id, terminal_id
    FROM ${card_sequence}
    WHERE jump_cents > 0 AND terminal_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 2
), reach (card_id, other) AS (
    SELECT card_id, card_id FROM links
    UNION
    SELECT reach.card_id, b.card_id
    FROM reach JOIN links a ON a.card_id = other JOIN links b USING (terminal_id)
)
SELECT reach.card_id, min(other) AS ring_id, count(DISTINCT other) AS ring_cards,
    count(DISTINCT terminal_id) AS ring_terminals
FROM reach JOIN links ON links.card_id = other
GROUP BY ALL
