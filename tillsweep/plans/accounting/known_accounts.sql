SELECT DISTINCT merchant_id, bsb, ltrim(account_nr, '0') AS account
FROM (FROM merchants UNION ALL BY NAME FROM ledger_entries WHERE tran_code = 50)
WHERE merchant_id IS NOT NULL AND bsb IS NOT NULL AND account_nr IS NOT NULL
