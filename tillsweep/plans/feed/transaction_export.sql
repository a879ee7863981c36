SELECT txn_id, card_id, terminal_id,
    floor(epoch(txn_ts))::BIGINT AS txn_epoch_s,
    floor(epoch(download_ts))::BIGINT AS download_epoch_s,
    (SELECT ${dollar_text} FROM (SELECT old_cents AS cents)) AS old_dollars,
    (SELECT ${dollar_text} FROM (SELECT amount_cents AS cents)) AS amount_dollars,
    (SELECT ${dollar_text} FROM (SELECT new_cents AS cents)) AS new_dollars
FROM card_txns
