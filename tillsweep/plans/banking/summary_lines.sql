SELECT lodgement_nr, created_ts,
    CASE WHEN tran_code = 50 THEN 'credit' ELSE 'debit' END AS line_kind,
    concat(
        printf('%-11s  ', concat(CASE WHEN tran_code = 50 THEN merchant_id END)),
        rpad(coalesce(title, ''), 29, ' '),
        printf('  %-7s%-10s', concat(bsb[:3] || '-' || bsb[4:6]), concat(account_nr)),
        repeat(' ', CASE WHEN tran_code = 50 THEN 16 ELSE 2 END),
        printf('%12s', concat(amount_dollars))
    ) AS line
FROM ${cents_to_dollars}
