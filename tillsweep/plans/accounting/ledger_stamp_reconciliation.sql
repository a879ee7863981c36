WITH credits AS (
    SELECT lodgement_nr, count(*) AS n, sum(amount_cents) AS cents
    FROM ledger_entries WHERE tran_code = 50 GROUP BY ALL
), stamps AS (
    SELECT lodgement_nr, count(*) AS n, sum(amount_cents) AS cents FROM card_txns GROUP BY ALL
)
SELECT lodgement_nr,
    coalesce(credits.n, 0) AS credit_rows, coalesce(credits.cents, 0)::BIGINT AS credit_cents,
    coalesce(stamps.n, 0) AS txn_count, coalesce(stamps.cents, 0)::BIGINT AS txn_cents,
    CASE
        WHEN credit_rows = 0 THEN 'no_credit'
        WHEN txn_count = 0 THEN 'no_transactions'
        WHEN credit_rows > 1 THEN 'repeated_credit'
        WHEN credit_cents <> txn_cents THEN 'amount_differs'
        ELSE 'ok'
    END AS finding
FROM credits FULL JOIN stamps USING (lodgement_nr)
WHERE lodgement_nr IS NOT NULL
