WITH credits AS (
    SELECT DISTINCT line, bsb, account_nr, amount_cents
    FROM ${bank_file_scan} JOIN bank_archive USING (file_name, line_no)
    WHERE tran_code = 50
), paid AS (
    SELECT bsb, account_nr, count(*) AS payment_count, sum(amount_cents)::BIGINT AS paid_cents
    FROM credits
    GROUP BY ALL
)
SELECT paid.*, count(k.merchant_id) AS owner_count,
    CASE WHEN count(k.merchant_id) = 1 THEN min(k.merchant_id) END AS merchant_id
FROM paid LEFT JOIN ${known_accounts} k ON k.bsb = paid.bsb AND account = ltrim(account_nr, '0')
GROUP BY ALL
