WITH pairs AS (
    SELECT t.txn_id, t.lodgement_nr IS NOT NULL AS already_paid, f.txn_id IS NOT NULL AS in_feed,
        [
            t.download_ts IS DISTINCT FROM f.download_ts,
            t.terminal_id IS DISTINCT FROM f.terminal_id,
            t.card_id IS DISTINCT FROM f.card_id,
            t.txn_ts IS DISTINCT FROM f.txn_ts,
            t.old_cents IS DISTINCT FROM f.old_cents,
            t.amount_cents IS DISTINCT FROM f.amount_cents,
            t.new_cents IS DISTINCT FROM f.new_cents,
            t.status IS DISTINCT FROM f.status,
            t.error_code IS DISTINCT FROM f.error_code
        ] AS differs
    FROM card_txns t LEFT JOIN (SELECT DISTINCT * FROM txn_feed) f ON t.txn_id = f.txn_id
)
SELECT txn_id,
    CASE
        WHEN NOT in_feed THEN 'missing_upstream'
        WHEN bool_and(list_bool_or(differs)) THEN 'revised'
        ELSE 'second_version'
    END AS finding,
    count(*) FILTER (in_feed) AS feed_versions,
    CASE WHEN in_feed THEN concat_ws(
        ',',
        CASE WHEN bool_or(differs[1]) THEN 'download_ts' END,
        CASE WHEN bool_or(differs[2]) THEN 'terminal_id' END,
        CASE WHEN bool_or(differs[3]) THEN 'card_id' END,
        CASE WHEN bool_or(differs[4]) THEN 'txn_ts' END,
        CASE WHEN bool_or(differs[5]) THEN 'old_cents' END,
        CASE WHEN bool_or(differs[6]) THEN 'amount_cents' END,
        CASE WHEN bool_or(differs[7]) THEN 'new_cents' END,
        CASE WHEN bool_or(differs[8]) THEN 'status' END,
        CASE WHEN bool_or(differs[9]) THEN 'error_code' END
    ) END AS changed_columns,
    already_paid
FROM pairs
GROUP BY txn_id, already_paid, in_feed
HAVING NOT in_feed OR bool_or(list_bool_or(differs))
