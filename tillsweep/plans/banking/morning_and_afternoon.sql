-- The payouts of a settlement, and of a second one after a load, each with its session: 1 or 2.
WITH morning AS ${lodgement_numbers}, afternoon AS (
    WITH run AS (SELECT DATE '2024-02-28' AS business_date), backlog AS (
        SELECT * FROM ${ingest_new_transactions} a
        WHERE is_new OR NOT EXISTS (
            FROM morning m JOIN terminals t USING (merchant_id)
            WHERE t.terminal_id = a.terminal_id AND m.lodgement_nr IS NOT NULL
        )
    ), taken AS (SELECT count(lodgement_nr) + sign(count(lodgement_nr)) AS numbers FROM morning)
    SELECT p.* REPLACE ((lodgement_nr::BIGINT + numbers)::VARCHAR AS lodgement_nr)
    FROM ${payouts_of_day} p, taken
)
SELECT 1 AS session, * FROM morning UNION ALL BY NAME SELECT 2 AS session, * FROM afternoon
