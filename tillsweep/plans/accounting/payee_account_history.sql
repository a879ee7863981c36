WITH credits AS (
    SELECT *,
        dense_rank() OVER (PARTITION BY merchant_id ORDER BY created_ts, bsb, account_nr)
        - dense_rank() OVER (PARTITION BY merchant_id, bsb, account_nr ORDER BY created_ts) AS run
    FROM ledger_entries
    WHERE tran_code = 50 AND COLUMNS(['merchant_id', 'created_ts', 'bsb', 'account_nr']) IS NOT NULL
), periods AS (
    SELECT merchant_id, bsb, account_nr, run, min(created_ts) AS valid_from,
        count(*) AS payment_count, coalesce(sum(amount_cents), 0)::BIGINT AS paid_cents
    FROM credits
    GROUP BY ALL
)
SELECT merchant_id, (row_number() OVER in_time)::INT AS period_no, bsb, account_nr, valid_from,
    lead(valid_from) OVER in_time AS valid_to, payment_count, paid_cents,
    merchants.merchant_id IS NOT NULL AS is_on_file
FROM periods LEFT JOIN merchants USING (merchant_id, bsb, account_nr)
WINDOW in_time AS (PARTITION BY merchant_id ORDER BY valid_from, bsb, account_nr)
