WITH unmatched AS (
    SELECT x.terminal_id,
        CASE
            WHEN x.terminal_id IS NULL THEN 'null_terminal'
            WHEN t.terminal_id IS NULL THEN 'unknown_terminal'
            WHEN t.merchant_id IS NULL THEN 'no_merchant'
            ELSE 'unknown_merchant'
        END AS reason,
        count(*) AS txn_count, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents,
        min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts
    FROM card_txns x
    LEFT JOIN terminals t ON t.terminal_id = x.terminal_id
    LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
    WHERE lodgement_nr IS NULL AND m.merchant_id IS NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT min(t.terminal_id)
    FROM terminals t, (SELECT 'abcdefghijklmnopqrstuvwxyz' AS letters)
    WHERE reason = 'unknown_terminal'
        AND translate(trim(t.terminal_id, ' '), letters, upper(letters))
            = translate(trim(unmatched.terminal_id, ' '), letters, upper(letters))
) AS likely_terminal_id
FROM unmatched
