SELECT business_date,
    (row_number() OVER (PARTITION BY business_date ORDER BY paid_cents DESC, merchant_id))::INT
        AS payout_rank,
    merchant_id, paid_cents,
    paid_cents / sum(paid_cents) OVER (PARTITION BY business_date) AS day_share
FROM ${pay_days}
WHERE paid_cents > 0
QUALIFY payout_rank <= 10
