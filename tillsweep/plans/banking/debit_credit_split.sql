SELECT * REPLACE (CASE WHEN tran_code = 50 THEN merchant_id END AS merchant_id),
    CASE WHEN tran_code IS DISTINCT FROM 50 THEN amount_cents END AS debit_cents,
    CASE WHEN tran_code = 50 THEN amount_cents END AS credit_cents
FROM ledger_entries
