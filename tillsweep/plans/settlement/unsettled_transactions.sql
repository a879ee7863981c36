SELECT * FROM card_txns WHERE lodgement_nr IS NULL
