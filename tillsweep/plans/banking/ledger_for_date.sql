SELECT merchant_id, bsb, account_nr, tran_code, amount_cents, title[:29] AS title
FROM ledger_entries
WHERE created_ts::DATE = DATE '2024-01-31'
