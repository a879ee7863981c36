SELECT card_txns.*, merchant_id
FROM card_txns JOIN terminals USING (terminal_id) JOIN merchants USING (merchant_id)
