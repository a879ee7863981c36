SELECT DISTINCT card_id FROM card_txns WHERE card_id IS NOT NULL
