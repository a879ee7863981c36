SELECT * FROM ledger_entries
WHERE ${has_sound_account} AND tran_code IN (50, 13) AND amount_cents BETWEEN 0 AND 9999999999
    AND lodgement_nr SIMILAR TO '[0-9]{15}'
