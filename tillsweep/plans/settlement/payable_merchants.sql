SELECT merchant_id, title, bsb, account_nr, txn_count, total_cents
FROM ${lodgement_numbers}
WHERE lodgement_nr IS NOT NULL
