SELECT 6 + row_number() OVER (ORDER BY lodgement_nr NULLS LAST, line) AS line_no, line_kind, line
FROM ${summary_lines}
WHERE created_ts::DATE = DATE '2024-01-31'
UNION ALL
SELECT line_count - 5, 'total', total_line
FROM ${banking_summary_backfill}
WHERE report_date = DATE '2024-01-31'
