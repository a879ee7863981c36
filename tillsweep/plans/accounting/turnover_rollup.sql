SELECT
    CASE
        WHEN terminal_id IS NOT NULL THEN 'terminal'
        WHEN merchant_id IS NOT NULL THEN 'merchant'
        WHEN month_start IS NOT NULL THEN 'month'
        ELSE 'all'
    END AS rollup_level,
    month_start, merchant_id, terminal_id, count(*) AS txn_count,
    sum(greatest(amount_cents, 0))::BIGINT AS purchase_cents,
    sum(least(amount_cents, 0))::BIGINT AS refund_cents, count(DISTINCT card_id) AS card_count
FROM (SELECT *, date_trunc('month', txn_ts)::DATE AS month_start FROM ${merchant_transactions})
WHERE txn_ts IS NOT NULL
GROUP BY ROLLUP (month_start, merchant_id, terminal_id)
HAVING txn_count > 0
