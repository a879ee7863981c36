-- Every merchant's closing position on every day, for each row of the outer table minimums.
WITH RECURSIVE deliveries AS (
    SELECT merchant_id, greatest(download_ts::DATE, DATE '2023-12-01') AS day,
        sum(amount_cents)::BIGINT AS cents, count(*) AS n
    FROM ${merchant_transactions}
    WHERE download_ts IS NOT NULL
    GROUP BY ALL
), walk (minimum_cents, merchant_id, business_date, due_cents, txn_count, is_paid) AS (
    SELECT minimum_cents, merchant_id, DATE '2023-11-30', 0::BIGINT, 0::BIGINT, false
    FROM minimums, merchants
    UNION ALL
    SELECT minimum_cents, walk.merchant_id, business_date + 1 AS today,
        if(is_paid, 0, due_cents) + coalesce(cents, 0) AS due,
        if(is_paid, 0, txn_count) + coalesce(n, 0),
        due > if(today = last_day(today), 0, minimum_cents)
    FROM walk LEFT JOIN deliveries d ON d.merchant_id = walk.merchant_id AND day = business_date + 1
    WHERE business_date < DATE '2024-02-29'
)
SELECT * FROM walk WHERE business_date >= DATE '2023-12-01'
