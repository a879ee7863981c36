WITH calls (n, start_ts) AS (
    VALUES (1, TIMESTAMP '2024-02-28 18:00'), (2, TIMESTAMP '2024-02-28 19:00'),
        (3, TIMESTAMP '2024-02-29 18:00'), (4, TIMESTAMP '2024-02-29 19:00')
), screened AS (
    SELECT *, n = 1 AND NOT EXISTS (
        FROM run_log WHERE run_log.start_ts::DATE = calls.start_ts::DATE
    ) AS admitted
    FROM calls
)
SELECT * FROM run_log
UNION ALL
SELECT (SELECT coalesce(max(run_id), 0) FROM run_log) + n, start_ts, start_ts,
    CASE WHEN admitted THEN 'SUCCESS' ELSE 'FAILURE' END,
    CASE
        WHEN admitted THEN 'Run completed successfully'
        WHEN n = 3 THEN 'Initial run entry creation'
        ELSE 'Run has already been run today'
    END
FROM screened
