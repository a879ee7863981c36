SELECT txn_id, lodgement_nr AS old_lodgement_nr, amount_cents, merchant_id
FROM card_txns
LEFT JOIN terminals USING (terminal_id)
ANTI JOIN (FROM ledger_entries WHERE tran_code = 50) USING (lodgement_nr)
WHERE lodgement_nr IS NOT NULL
