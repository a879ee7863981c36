WITH successes AS (SELECT start_ts::DATE AS run_date FROM run_log WHERE outcome = 'SUCCESS')
SELECT day::DATE AS business_date,
    CASE WHEN day = last_day(day) THEN 0 ELSE ${minimum_cents} END AS minimum_cents,
    (SELECT count(*) FROM run_log WHERE start_ts::DATE = day) AS attempts,
    EXISTS (FROM successes WHERE run_date = day) AS succeeded,
    (SELECT max(run_date) FROM successes WHERE run_date <= day) AS last_success,
    (SELECT count(*) FROM card_txns WHERE download_ts::DATE = day) AS downloaded_txns,
    (
        SELECT coalesce(sum(amount_cents), 0)::BIGINT
        FROM ledger_entries WHERE tran_code = 50 AND created_ts::DATE = day
    ) AS credit_cents
FROM generate_series(DATE '2023-12-01', DATE '2024-02-29', INTERVAL 1 DAY) days (day)
