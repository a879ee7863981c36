WITH sessions AS ${morning_and_afternoon}, entries AS (
    (WITH payouts AS (FROM sessions WHERE session = 1) SELECT 'AM' AS tag, * FROM ${entries_of_payouts})
    UNION ALL
    (WITH payouts AS (FROM sessions WHERE session = 2) SELECT 'PM' AS tag, * FROM ${entries_of_payouts})
), stamps AS (
    SELECT lodgement_nr, txn_count FROM sessions
)
SELECT 'DS_28022024_' || tag || '.dat' AS file_name,
    1 + row_number() OVER (PARTITION BY tag ORDER BY lodgement_nr) AS line_no,
    lodgement_nr, tran_code, bsb, lpad(account_nr, 9, '0') AS account_nr, amount_cents, merchant_id,
    coalesce(txn_count, 0) AS stamped_rows
FROM entries LEFT JOIN stamps USING (lodgement_nr)
