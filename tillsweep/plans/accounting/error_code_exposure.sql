SELECT date_trunc('month', txn_ts)::DATE AS month_start, status, error_code, count(*) AS txn_count,
    coalesce(sum(amount_cents) FILTER (lodgement_nr IS NOT NULL), 0)::BIGINT AS paid_cents,
    coalesce(sum(amount_cents) FILTER (lodgement_nr IS NULL), 0)::BIGINT AS unpaid_cents,
    count(*) FILTER (old_cents - amount_cents <> new_cents) AS miscalculated_count,
    coalesce(sum(amount_cents - old_cents + new_cents), 0)::BIGINT AS overcharged_cents
FROM card_txns
GROUP BY ALL
