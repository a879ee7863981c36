-- The header record for an outer column business_date.
SELECT concat(
    '0', repeat(' ', 17), rpad(reel_sequence, 2, ' '), rpad(bank_code, 3, ' '), repeat(' ', 7),
    rpad(coalesce(o.title, ''), 26, ' '), o.bsb, rpad(description, 12, ' '),
    strftime(business_date, '%d%m%y'), repeat(' ', 40)
)
FROM ${active_settings} JOIN organisations o USING (org_id)
