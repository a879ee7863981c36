WITH movements AS (
    SELECT merchant_id, date_trunc('month', download_ts) AS month, amount_cents AS taken, 0 AS paid
    FROM ${merchant_transactions}
    UNION ALL
    SELECT merchant_id, date_trunc('month', created_ts), 0, amount_cents
    FROM ledger_entries WHERE tran_code = 50
), months (month_start) AS (
    VALUES (DATE '2023-12-01'), (DATE '2024-01-01'), (DATE '2024-02-01')
)
SELECT merchant_id, month_start,
    coalesce(sum(taken - paid) FILTER (month < month_start), 0)::BIGINT AS opening_cents,
    coalesce(sum(taken) FILTER (month = month_start AND taken > 0), 0)::BIGINT AS purchase_cents,
    coalesce(sum(taken) FILTER (month = month_start AND taken < 0), 0)::BIGINT AS refund_cents,
    coalesce(sum(paid) FILTER (month = month_start), 0)::BIGINT AS paid_cents,
    coalesce(sum(taken - paid) FILTER (month <= month_start), 0)::BIGINT AS closing_cents
FROM (FROM merchants, months) LEFT JOIN movements USING (merchant_id)
GROUP BY merchant_id, month_start
