SELECT txn_id, card_id, position, prev.new_cents AS prev_new_cents,
    coalesce(jump_cents <> 0, false) AS is_break
FROM ${card_sequence}
