SELECT merchant_id, txn_ts::DATE AS txn_date, count(*) AS txn_count,
    coalesce(sum(amount_cents), 0)::BIGINT AS net_cents,
    CASE
        WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged'
    END AS merge_action
FROM ${ingest_new_transactions}
JOIN terminals USING (terminal_id)
JOIN merchants USING (merchant_id)
GROUP BY ALL
