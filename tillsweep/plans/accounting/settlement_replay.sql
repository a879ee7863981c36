WITH minimums (minimum_cents) AS ${minimum_cents}
SELECT business_date, merchant_id, due_cents AS amount_cents, txn_count
FROM ${day_by_day_balances}
WHERE is_paid
