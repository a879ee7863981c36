WITH RECURSIVE accounts AS (
    FROM ${known_accounts} SEMI JOIN merchants USING (merchant_id)
), reach (merchant_id, other) AS (
    SELECT merchant_id, merchant_id FROM merchants
    UNION
    SELECT reach.merchant_id, b.merchant_id
    FROM reach JOIN accounts a ON a.merchant_id = other JOIN accounts b USING (bsb, account)
), paid AS (
    SELECT merchant_id AS other, sum(amount_cents) AS cents
    FROM ledger_entries WHERE tran_code = 50 GROUP BY ALL
)
SELECT merchant_id, min(other) AS group_id, count(*) AS group_size,
    coalesce(sum(cents), 0)::BIGINT AS group_paid_cents
FROM reach LEFT JOIN paid USING (other)
GROUP BY merchant_id
