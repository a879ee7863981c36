WITH payments AS (
    SELECT lodgement_nr, min(merchant_id) AS merchant_id, min(created_ts)::DATE AS paid_date
    FROM ledger_entries WHERE tran_code = 50 GROUP BY ALL
)
SELECT lodgement_nr, terminal_id, merchant_id, paid_date, count(*) AS txn_count,
    sum(greatest(amount_cents, 0))::BIGINT AS purchase_cents,
    sum(least(amount_cents, 0))::BIGINT AS refund_cents,
    coalesce(sum(amount_cents), 0)::BIGINT AS net_cents,
    min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts
FROM card_txns JOIN payments USING (lodgement_nr)
GROUP BY ALL
