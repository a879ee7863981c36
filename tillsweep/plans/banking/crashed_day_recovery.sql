WITH days AS (
    SELECT created_ts::DATE AS business_date, count(*) AS credit_count,
        coalesce(sum(amount_cents), 0)::BIGINT AS credit_cents,
        bool_and(finding IS NOT DISTINCT FROM 'ok') AS reconciled
    FROM ledger_entries LEFT JOIN ${ledger_stamp_reconciliation} USING (lodgement_nr)
    WHERE created_ts IS NOT NULL
    GROUP BY ALL
    HAVING bool_and(tran_code IS NOT DISTINCT FROM 50)
), judged AS (
    SELECT business_date, credit_count, credit_cents,
        (
            SELECT coalesce(max(lodgement_nr[9:])::BIGINT, 0) + 1
            FROM (SELECT lodgement_nr FROM ledger_entries UNION SELECT lodgement_nr FROM card_txns)
            WHERE lodgement_nr SIMILAR TO '[0-9]{15}'
                AND lodgement_nr[:8] = strftime(business_date, '%Y%m%d')
        ) AS counter,
        (SELECT count(*) FROM ${fitting_entries} WHERE created_ts::DATE = business_date) AS fitting,
        reconciled
    FROM days
)
SELECT business_date, credit_count, credit_cents,
    CASE
        WHEN NOT reconciled THEN 'unreconciled'
        WHEN fitting < credit_count OR credit_count >= 999999 OR credit_cents > 9999999999
            OR counter > 9999999 THEN 'unfit'
        ELSE 'completed'
    END AS outcome,
    CASE WHEN outcome = 'completed'
        THEN strftime(business_date, '%Y%m%d') || printf('%07d', counter) END AS debit_lodgement_nr,
    CASE WHEN outcome = 'completed' THEN credit_count + 3 END AS file_lines
FROM judged
