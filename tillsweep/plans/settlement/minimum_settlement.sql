SELECT business_date,
    CASE WHEN business_date = last_day(business_date) THEN 0 ELSE ${minimum_cents} END
        AS minimum_cents
FROM (SELECT DISTINCT download_ts::DATE AS business_date FROM card_txns)
WHERE business_date IS NOT NULL
