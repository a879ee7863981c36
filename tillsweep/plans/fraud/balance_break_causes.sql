SELECT txn_id, card_id, prev.txn_id AS prev_txn_id,
    row_number() OVER (PARTITION BY card_id ORDER BY position) AS break_no, jump_cents,
    CASE
        WHEN EXISTS (
            FROM txn_feed f ANTI JOIN card_txns USING (txn_id)
            WHERE f.txn_id IS NOT NULL AND f.card_id = s.card_id
                AND f.old_cents = s.prev.new_cents AND f.new_cents = s.old_cents
                AND f.txn_ts BETWEEN s.prev.txn_ts AND s.txn_ts
        ) THEN 'awaiting_load'
        WHEN jump_cents < 0 THEN 'lowered'
        WHEN old_cents = prev.old_cents THEN 'restored'
        ELSE 'raised'
    END AS cause
FROM ${card_sequence} s
WHERE jump_cents <> 0
