SELECT 6 + row_number() OVER (ORDER BY card_id, position) AS line_no,
    card_id, txn_id, trail_status, line
FROM ${fraud_trail} JOIN ${fraud_lines} USING (txn_id)
