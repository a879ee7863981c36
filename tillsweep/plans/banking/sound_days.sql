SELECT * FROM ${daily_control_totals}
WHERE balanced AND credit_cents <= 9999999999 AND record_count <= 999999 AND record_count = (
    SELECT count(*) FROM ${fitting_entries} WHERE created_ts::DATE = business_date
)
