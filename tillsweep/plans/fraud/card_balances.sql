SELECT card_id, count(*) AS txn_count, arg_max(new_cents, position) AS balance_cents,
    max(txn_ts) AS last_txn_ts, sum(greatest(amount_cents, 0))::BIGINT AS spent_cents,
    sum(greatest(-amount_cents, 0))::BIGINT AS reloaded_cents,
    count(*) FILTER (jump_cents <> 0) AS break_count,
    coalesce(sum(jump_cents), 0)::BIGINT AS unexplained_cents,
    arg_min(txn_id, position) FILTER (jump_cents <> 0) AS first_break_txn_id
FROM ${card_sequence}
GROUP BY card_id
