WITH RECURSIVE placed AS ${card_sequence}, links AS (
    SELECT child.txn_id, child.card_id, arg_max(parent.txn_id, parent.position) AS parent_txn_id
    FROM placed child
    LEFT JOIN placed parent ON parent.card_id = child.card_id
        AND parent.new_cents = child.old_cents AND parent.position < child.position
    GROUP BY ALL
), chains AS (
    SELECT *, txn_id AS root_txn_id, 0::BIGINT AS depth FROM links WHERE parent_txn_id IS NULL
    UNION ALL
    SELECT links.*, root_txn_id, depth + 1
    FROM chains JOIN links ON links.parent_txn_id = chains.txn_id
)
SELECT *, (SELECT count(*) FROM links WHERE links.parent_txn_id = chains.txn_id) AS child_count
FROM chains
