SELECT t.*, row_number() OVER on_card AS position, lag(t) OVER on_card AS prev,
    old_cents - lag(new_cents) OVER on_card AS jump_cents
FROM card_txns t
WHERE card_id IS NOT NULL
WINDOW on_card AS (PARTITION BY card_id ORDER BY txn_ts NULLS LAST, txn_id)
