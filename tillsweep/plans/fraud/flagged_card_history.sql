SELECT * FROM card_txns SEMI JOIN ${balance_breaks} USING (card_id)
