WITH pay_dates AS (
    SELECT lodgement_nr, min(created_ts)::DATE AS paid_date
    FROM ledger_entries WHERE tran_code = 50 GROUP BY ALL
), delays AS (
    SELECT merchant_id, amount_cents, paid_date - txn_ts::DATE AS delay
    FROM ${merchant_transactions} JOIN pay_dates USING (lodgement_nr)
    WHERE amount_cents > 0 AND delay IS NOT NULL
)
SELECT merchant_id, count(*) AS txn_count, avg(delay) AS mean_days,
    sum(delay * amount_cents) / sum(amount_cents) AS weighted_days, max(delay)::INT AS max_days,
    coalesce(sum(amount_cents) FILTER (delay > 7), 0)::BIGINT AS over_week_cents
FROM delays
GROUP BY merchant_id
