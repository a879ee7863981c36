WITH runs AS (
    SELECT unnest([DATE '2024-02-28', DATE '2024-02-29']) AS business_date
    EXCEPT SELECT start_ts::DATE FROM run_log
), stages AS (
    SELECT stage, max(business_date) AS last_run
    FROM (
        VALUES ('before', DATE '2024-02-27'), ('after_daily', DATE '2024-02-28'),
            ('after_month_end', DATE '2024-02-29')
    ) moments (stage, up_to) LEFT JOIN runs ON business_date <= up_to
    GROUP BY stage
), owned AS (
    SELECT * FROM ${ingest_new_transactions} JOIN terminals USING (terminal_id)
), sums AS (
    SELECT stage, last_run, m.merchant_id, bsb, account_nr,
        count(txn_id) FILTER (lodgement_nr IS NULL) AS open_count,
        coalesce(sum(amount_cents) FILTER (lodgement_nr IS NULL), 0)::BIGINT AS open_cents,
        coalesce(sum(amount_cents) FILTER (lodgement_nr IS NOT NULL), 0)::BIGINT AS old_cents
    FROM stages CROSS JOIN merchants m
        LEFT JOIN owned o ON o.merchant_id = m.merchant_id AND (NOT is_new OR last_run IS NOT NULL)
    GROUP BY ALL
), judged AS (
    SELECT *, ${has_sound_account} AS sound FROM sums
), paid AS (
    SELECT *,
        CASE WHEN sound AND open_cents > CASE last_run
            WHEN DATE '2024-02-28' THEN ${minimum_cents} WHEN DATE '2024-02-29' THEN 0
        END THEN open_cents ELSE 0 END AS paid_cents
    FROM judged
), credits AS (
    SELECT merchant_id, sum(amount_cents)::BIGINT AS booked_cents
    FROM ledger_entries WHERE tran_code = 50 GROUP BY ALL
)
SELECT stage, merchant_id, IF(paid_cents > 0, 0, open_count) AS unpaid_count,
    open_cents - paid_cents AS unpaid_cents,
    sound AND open_cents - paid_cents > ${minimum_cents} AS payable,
    old_cents + paid_cents AS stamped_cents, coalesce(booked_cents, 0) + paid_cents AS credited_cents
FROM paid LEFT JOIN credits USING (merchant_id)
