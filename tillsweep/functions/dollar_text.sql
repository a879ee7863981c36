-- The report text of an outer column named cents.
SELECT CASE WHEN cents > 0 THEN '' ELSE '00' END
    || regexp_replace((cents * 0.01)::VARCHAR, '^(-?)0', '\1')
