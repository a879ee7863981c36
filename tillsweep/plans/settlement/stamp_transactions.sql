SELECT txn_id, coalesce(t.lodgement_nr, p.lodgement_nr) AS lodgement_nr,
    t.lodgement_nr IS NULL AND p.lodgement_nr IS NOT NULL AS newly_stamped
FROM card_txns t
LEFT JOIN terminals USING (terminal_id)
LEFT JOIN ${lodgement_numbers} p USING (merchant_id)
