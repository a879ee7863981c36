WITH totals AS (
    SELECT *, DATE '2024-02-28' AS business_date FROM ${control_totals} WHERE record_count > 0
)
SELECT 1::BIGINT AS line_no, ${header_record} AS line FROM totals
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY lodgement_nr), ${detail_record} FROM ${settlement_ledger}
UNION ALL
SELECT record_count + 2, ${footer_record} FROM totals
