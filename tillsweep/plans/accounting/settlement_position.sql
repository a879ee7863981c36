SELECT download_ts::DATE AS download_date,
    CASE
        WHEN lodgement_nr IS NOT NULL THEN 'paid'
        WHEN total_cents IS NULL THEN 'unmatched'
        WHEN NOT above_minimum THEN 'below_minimum'
        WHEN NOT payable THEN 'bad_account'
        ELSE 'payable'
    END AS state,
    count(*) AS txn_count, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM card_txns
LEFT JOIN terminals USING (terminal_id)
LEFT JOIN ${merchant_totals} USING (merchant_id)
GROUP BY 1, 2
