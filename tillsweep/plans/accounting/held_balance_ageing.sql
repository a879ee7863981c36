SELECT merchant_id,
    coalesce(sum(amount_cents) FILTER (age <= 7), 0)::BIGINT AS cents_to_7,
    coalesce(sum(amount_cents) FILTER (age BETWEEN 8 AND 30), 0)::BIGINT AS cents_8_to_30,
    coalesce(sum(amount_cents) FILTER (age > 30), 0)::BIGINT AS cents_over_30,
    coalesce(sum(amount_cents) FILTER (age IS NULL), 0)::BIGINT AS cents_undated,
    coalesce(sum(amount_cents), 0)::BIGINT AS total_cents, min(txn_ts)::DATE AS oldest_txn_date
FROM (SELECT *, DATE '2024-02-28' - txn_ts::DATE AS age FROM ${merchant_transactions})
WHERE lodgement_nr IS NULL
GROUP BY merchant_id
