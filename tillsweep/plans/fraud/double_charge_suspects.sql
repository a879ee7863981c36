SELECT txn_id, lag(txn_id) OVER alike AS prev_txn_id, card_id, terminal_id, amount_cents,
    floor(epoch(txn_ts - lag(txn_ts) OVER alike))::BIGINT AS gap_s,
    lodgement_nr IS NOT NULL AND lag(lodgement_nr) OVER alike IS NOT NULL AS both_paid
FROM card_txns
WHERE amount_cents > 0 AND COLUMNS(['card_id', 'terminal_id', 'txn_ts']) IS NOT NULL
WINDOW alike AS (PARTITION BY card_id, terminal_id, amount_cents ORDER BY txn_ts, txn_id)
QUALIFY epoch(txn_ts - lag(txn_ts) OVER alike) <= 60
