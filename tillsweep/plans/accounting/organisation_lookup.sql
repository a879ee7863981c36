SELECT lodgement_nr, created_ts, tran_code, amount_cents, e.bsb, e.account_nr,
    org_id AS payer_id, o.bsb AS payer_bsb, o.account_nr AS payer_account_nr,
    o.title[:32] AS payer_title,
    coalesce(tran_code = 50, false) = coalesce(
        e.bsb = o.bsb AND ltrim(e.account_nr, '0') = ltrim(o.account_nr, '0'), false
    ) AS is_misrouted
FROM ledger_entries e, organisations o JOIN ${active_settings} USING (org_id)
