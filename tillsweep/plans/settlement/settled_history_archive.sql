WITH closed AS (
    SELECT lodgement_nr, date_trunc('month', created_ts)::DATE AS archive_month
    FROM ledger_entries JOIN ${ledger_stamp_reconciliation} USING (lodgement_nr)
    WHERE finding = 'ok' AND tran_code = 50
        AND created_ts >= DATE '2023-12-01' AND created_ts < DATE '2024-02-01'
)
SELECT txn_id, archive_month, card_id, amount_cents, lodgement_nr,
    card_id IS NOT NULL AND coalesce(old_cents <> lag(new_cents) OVER on_card, false) AS is_break
FROM ${ingest_append} LEFT JOIN closed USING (lodgement_nr)
WINDOW on_card AS (PARTITION BY card_id ORDER BY txn_ts NULLS LAST, txn_id)
