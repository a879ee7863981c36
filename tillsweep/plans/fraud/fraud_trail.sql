SELECT s.* EXCLUDE (prev, jump_cents),
    CASE WHEN position < broke_at THEN 'before' WHEN position = broke_at THEN 'detected'
        ELSE 'after' END AS trail_status
FROM ${card_sequence} s
JOIN (SELECT card_id, min(position) AS broke_at FROM ${balance_breaks} GROUP BY ALL) USING (card_id)
