-- Adds to the outer table earlier_payments those of the outer table day, if it has had no run.
WITH run AS (
    SELECT business_date FROM day EXCEPT SELECT start_ts::DATE FROM run_log
), backlog AS (
    SELECT arrivals.* FROM arrivals, run
    WHERE loadable_from <= run.business_date + TIME '18:00' AND NOT EXISTS (
        FROM earlier_payments p JOIN terminals t USING (merchant_id)
        WHERE t.terminal_id = arrivals.terminal_id
            AND loadable_from <= p.business_date + TIME '18:00'
    )
)
SELECT * FROM earlier_payments
UNION ALL BY NAME
SELECT * FROM ${payouts_of_day} WHERE lodgement_nr IS NOT NULL
