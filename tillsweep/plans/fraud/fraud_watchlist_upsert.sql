WITH loaded AS ${ingest_append}, afterwards AS (
    WITH card_txns AS (FROM loaded) FROM ${first_break}
)
SELECT card_id, b.first_break_txn_id AS break_before, a.first_break_txn_id AS break_after,
    CASE
        WHEN break_before IS NULL THEN 'added'
        WHEN break_after IS NULL THEN 'cleared'
        WHEN break_before <> break_after THEN 'moved'
        ELSE 'unchanged'
    END AS merge_action
FROM ${first_break} b FULL JOIN afterwards a USING (card_id)
