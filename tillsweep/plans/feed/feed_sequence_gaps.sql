SELECT lag(txn_id) OVER (ORDER BY txn_id) + 1 AS gap_start, txn_id - 1 AS gap_end,
    txn_id - gap_start AS missing_count
FROM (SELECT txn_id FROM txn_feed UNION SELECT txn_id FROM card_txns)
QUALIFY missing_count > 0
