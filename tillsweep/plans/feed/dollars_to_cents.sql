SELECT txn_id, old_cents, amount_cents, new_cents FROM card_txns
