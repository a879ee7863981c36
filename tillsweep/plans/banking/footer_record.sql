-- The footer record for an outer row of control totals.
SELECT concat(
    '7', rpad(filler, 7, ' '), repeat(' ', 12),
    printf('%010d%010d%010d', net_cents, credit_cents, debit_cents),
    repeat(' ', 24), printf('%06d', record_count), repeat(' ', 40)
)
FROM ${active_settings}
