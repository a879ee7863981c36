SELECT *, txn_id NOT IN (SELECT txn_id FROM card_txns) AS is_new FROM ${ingest_append}
