SELECT
    max(value) FILTER (code = 'ORGID')::BIGINT AS org_id,
    max(value) FILTER (code = 'REELSEQUENCE') AS reel_sequence,
    max(value) FILTER (code = 'FICODE') AS bank_code,
    max(value) FILTER (code = 'HEADERDESCRIPTION') AS description,
    max(value) FILTER (code = 'FILLER') AS filler,
    max(value) FILTER (code = 'TRACE') AS trace,
    max(value) FILTER (code = 'REMITTER') AS remitter,
    max(value) FILTER (code = 'GST') AS gst
FROM app_parameters
WHERE kind = 'VARIABLE' AND active = 'Y'
