SELECT *
FROM (SELECT DISTINCT * FROM txn_feed WHERE txn_id IS NOT NULL) ANTI JOIN card_txns USING (txn_id)
QUALIFY count(*) OVER (PARTITION BY txn_id) = 1
