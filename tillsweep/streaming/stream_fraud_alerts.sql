SELECT * FROM ${first_break}
