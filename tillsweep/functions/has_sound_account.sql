-- Whether the outer columns bsb and account_nr can be paid into.
SELECT coalesce(bsb SIMILAR TO '[0-9]{6}' AND account_nr SIMILAR TO '[0-9]{1,9}', false)
