WITH lines AS (
    SELECT *, line SIMILAR TO '(?s)0.{119}' AS is_header,
        line SIMILAR TO '(?s)7.{19}[0-9]{30}.{24}[0-9]{6}.{40}' AS is_footer
    FROM bank_archive LEFT JOIN ${bank_file_scan} USING (file_name, line_no)
)
SELECT file_name, count(*) FILTER (is_header) AS header_count, count(tran_code) AS detail_count,
    count(*) FILTER (is_footer) AS footer_count,
    count(*) - header_count - detail_count - footer_count AS bad_count,
    coalesce(sum(amount_cents) FILTER (tran_code = 50), 0)::BIGINT AS credit_cents,
    coalesce(sum(amount_cents) FILTER (tran_code <> 50), 0)::BIGINT AS debit_cents,
    bad_count = 0 AND header_count = 1 AND footer_count = 1 AND detail_count > 0
        AND arg_min(is_header, line_no) AND arg_max(is_footer, line_no)
        AND credit_cents = debit_cents
        AND arg_max(line[21:50] || line[75:80], line_no)
            = printf('%010d%010d%010d%06d', 0, credit_cents, debit_cents, detail_count) AS is_valid
FROM lines
GROUP BY file_name
