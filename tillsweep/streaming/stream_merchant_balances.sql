SELECT merchant_id, count(*) AS txn_count, coalesce(sum(amount_cents), 0)::BIGINT AS owed_cents,
    owed_cents > ${minimum_cents} AS above_minimum
FROM ${ingest_append} JOIN terminals USING (terminal_id) JOIN merchants USING (merchant_id)
WHERE lodgement_nr IS NULL
GROUP BY merchant_id
