SELECT merchant_id, created_ts::DATE AS business_date, sum(amount_cents)::BIGINT AS paid_cents
FROM ledger_entries
WHERE tran_code = 50 AND COLUMNS(['merchant_id', 'created_ts', 'amount_cents']) IS NOT NULL
GROUP BY ALL
