SELECT * EXCLUDE (prev, jump_cents), prev.new_cents AS prev_new_cents
FROM ${card_sequence}
WHERE jump_cents <> 0
