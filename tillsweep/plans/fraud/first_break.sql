SELECT card_id, txn_id AS first_break_txn_id, prev_new_cents AS expected_cents,
    old_cents AS found_cents, count(*) OVER (PARTITION BY card_id) AS break_count
FROM ${balance_breaks}
QUALIFY position = min(position) OVER (PARTITION BY card_id)
