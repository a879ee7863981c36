SELECT file_name, line_no, line[2:4] || line[6:8] AS bsb, line[9:17] AS account_nr,
    line[19:20]::INT AS tran_code, line[21:30]::BIGINT AS amount_cents,
    nullif(rtrim(line[31:62], ' '), '') AS title, line[63:65] AS bank_flag,
    nullif(rtrim(line[66:80], ' '), '') AS lodgement_nr,
    nullif(rtrim(line[81:96], ' '), '') AS trace,
    nullif(rtrim(line[97:112], ' '), '') AS remitter,
    nullif(rtrim(line[113:120], ' '), '') AS gst
FROM bank_archive
WHERE line SIMILAR TO '(?s)1[0-9]{3}-[0-9]{12}.[0-9]{12}.{90}'
