WITH checked AS (
    SELECT merchant_id,
        CASE
            WHEN bsb IS NULL THEN 'no_bsb'
            WHEN bsb NOT SIMILAR TO '[0-9]{6}' THEN 'bad_bsb'
            WHEN account_nr IS NULL THEN 'no_account'
            WHEN account_nr NOT SIMILAR TO '[0-9]{1,9}' THEN 'bad_account'
        END AS problem,
        CASE WHEN problem IS NULL THEN bsb[:3] || '-' || bsb[4:] END AS bsb_text,
        CASE WHEN problem IS NULL THEN lpad(account_nr, 9, '0') END AS account_text
    FROM merchants
)
SELECT checked.*,
    CASE WHEN problem IS NULL THEN count(*) OVER (PARTITION BY bsb_text, account_text) - 1 END
        AS shared_with,
    coalesce(total_cents, 0) AS unsettled_cents
FROM checked LEFT JOIN ${merchant_totals} USING (merchant_id)
