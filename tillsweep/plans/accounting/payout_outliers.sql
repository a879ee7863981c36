SELECT *, list_sort(list(paid_cents) OVER recent)[5] AS usual_cents,
    paid_cents / usual_cents AS ratio
FROM ${pay_days}
WINDOW recent AS (
    PARTITION BY merchant_id ORDER BY business_date ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 9 AND usual_cents > 0 AND paid_cents > 5 * usual_cents
