SELECT merchant_id, count(*) AS txn_count, count(DISTINCT card_id) AS card_count,
    coalesce(sum(amount_cents) FILTER (lodgement_nr IS NOT NULL), 0)::BIGINT AS paid_cents,
    coalesce(sum(amount_cents) FILTER (lodgement_nr IS NULL), 0)::BIGINT AS unpaid_cents
FROM ${fraud_trail} LEFT JOIN ${active_terminals} USING (terminal_id)
WHERE trail_status <> 'before' AND amount_cents > 0
GROUP BY merchant_id
