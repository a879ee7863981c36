WITH minimums AS (SELECT unnest([0, 1000, 2000, 5000, 10000])::BIGINT AS minimum_cents), days AS (
    SELECT minimum_cents, day::DATE AS business_date
    FROM minimums, generate_series(DATE '2023-12-01', DATE '2024-02-29', INTERVAL 1 DAY) d (day)
)
SELECT minimum_cents, business_date, count(*) FILTER (is_paid) AS payment_count,
    coalesce(sum(due_cents) FILTER (is_paid), 0)::BIGINT AS paid_cents,
    count(*) FILTER (NOT is_paid AND due_cents > 0) AS held_merchants,
    coalesce(sum(due_cents) FILTER (NOT is_paid AND due_cents > 0), 0)::BIGINT AS held_cents
FROM days LEFT JOIN ${day_by_day_balances} USING (minimum_cents, business_date)
GROUP BY ALL
