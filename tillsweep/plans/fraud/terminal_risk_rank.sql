WITH RECURSIVE pairs AS (
    SELECT DISTINCT 'c' || card_id AS a, 't' || terminal_id AS b
    FROM card_txns
    WHERE card_id IS NOT NULL AND terminal_id IS NOT NULL
), edges AS (
    SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs
), marked AS (
    SELECT a AS node, count(*) AS degree,
        a IN (SELECT 'c' || card_id FROM ${card_sequence} WHERE jump_cents > 0) AS suspect
    FROM edges
    GROUP BY a
), nodes AS (
    SELECT node, degree, if(suspect, 1 / count(*) FILTER (suspect) OVER (), 0) AS seed FROM marked
), scores (iteration, node, degree, score) AS (
    SELECT 0, node, degree, seed FROM nodes
    UNION ALL
    SELECT iteration + 1, n.node, n.degree, 0.15 * seed + 0.85 * sum(score / s.degree)
    FROM scores s JOIN edges ON a = s.node JOIN nodes n ON n.node = b
    WHERE iteration < 10
    GROUP BY iteration, n.node, n.degree, seed
)
SELECT node[2:] AS terminal_id, degree AS card_count, score AS risk_score
FROM scores
WHERE iteration = 10 AND node LIKE 't%'
