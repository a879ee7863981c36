WITH batches AS (
    SELECT (row_number() OVER (ORDER BY session))::INTEGER AS file_no,
        min(lodgement_nr) AS first_lodgement_nr,
        (max(lodgement_nr)::BIGINT + 1)::VARCHAR AS last_lodgement_nr,
        count(*) AS credit_count, sum(total_cents)::BIGINT AS credit_cents
    FROM ${morning_and_afternoon}
    WHERE lodgement_nr IS NOT NULL
    GROUP BY session
), files AS (
    SELECT file_no, 'DS_28022024_TST' || if(file_no > 1, '-' || file_no, '') || '.dat' AS file_name,
        * EXCLUDE (file_no)
    FROM batches
)
SELECT *, credit_cents AS debit_cents, credit_cents AS booked_cents,
    (SELECT 'Deskbank file Name : ' || string_agg(file_name, ', ' ORDER BY file_no) FROM files)
        AS summary_line
FROM files
