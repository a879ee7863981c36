-- The ledger entries for the outer table payouts.
WITH paid AS (
    SELECT * FROM payouts WHERE lodgement_nr IS NOT NULL
), entries AS (
    SELECT bsb, account_nr, 50 AS tran_code, total_cents AS amount_cents, merchant_id, title,
        ' F ' AS bank_flag, lodgement_nr, business_date
    FROM paid
    UNION ALL
    SELECT o.bsb, o.account_nr, 13, sum(total_cents)::BIGINT, org_id, o.title[:32],
        ' N ', (max(lodgement_nr)::BIGINT + 1)::VARCHAR, business_date
    FROM paid, organisations o JOIN ${active_settings} USING (org_id)
    GROUP BY ALL
)
SELECT 1 AS record_type, entries.* EXCLUDE (business_date), trace, remitter, gst,
    business_date + TIME '18:00' AS created_ts
FROM entries, ${active_settings}
