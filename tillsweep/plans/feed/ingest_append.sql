SELECT * FROM card_txns UNION ALL BY NAME SELECT * FROM ${new_transactions}
