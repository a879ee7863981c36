WITH backlog AS ${ingest_append}, run AS (
    SELECT DATE '2024-02-28' AS business_date EXCEPT SELECT start_ts::DATE FROM run_log
), payouts AS ${payouts_of_day}
SELECT lodgement_nr, tran_code, merchant_id, bsb, account_nr, title, amount_cents
FROM ${entries_of_payouts}
