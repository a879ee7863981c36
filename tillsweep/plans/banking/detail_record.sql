-- The detail record of an outer ledger entry.
SELECT translate(concat(
    '1', bsb[:3], '-', bsb[4:], lpad(account_nr, 9, '0'), ' ', tran_code,
    printf('%010d', amount_cents),
    rpad(upper(replace(coalesce(title, ''), 'ß', 'SS')), 32, ' '),
    rpad(coalesce(bank_flag, ''), 3, ' '), lodgement_nr, rpad(coalesce(trace, ''), 16, ' '),
    rpad(coalesce(remitter, ''), 16, ' '), rpad(coalesce(gst, ''), 8, ' ')
), chr(10) || chr(13), '  ')
