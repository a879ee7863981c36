SELECT run_id, start_ts::DATE AS run_date, blocked_by IS NULL AS admitted, blocked_by,
    blocked_by IS NOT NULL AND outcome IS NOT DISTINCT FROM 'SUCCESS' AS breach
FROM run_log, LATERAL (
    SELECT min(other.run_id) AS blocked_by
    FROM run_log other
    WHERE other.start_ts::DATE = run_log.start_ts::DATE AND other.run_id < run_log.run_id
)
