SELECT txn_id, printf(
    '%16s  %14d  %-17s  %13s  %11s  %10s  %7s  %10s  %-15s',
    CASE trail_status WHEN 'detected' THEN 'FRAUD DETECTED >' WHEN 'after' THEN '>' ELSE '' END,
    txn_id, t.card_id, concat(upper(strftime(download_ts, '%d-%b-%Y'))), concat(t.terminal_id),
    concat(old_dollars), concat(amount_dollars), concat(new_dollars), concat(lodgement_nr)
) AS line
FROM ${fraud_trail} t JOIN ${transaction_export} USING (txn_id)
