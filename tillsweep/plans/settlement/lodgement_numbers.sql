WITH backlog AS (FROM card_txns), run AS (SELECT DATE '2024-02-28' AS business_date)
SELECT * FROM ${payouts_of_day}
