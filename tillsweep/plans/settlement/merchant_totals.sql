SELECT merchant_id, title, txn_count, total_cents,
    total_cents > ${minimum_cents} AS above_minimum, outcome = 'paid' AS payable
FROM ${lodgement_numbers}
