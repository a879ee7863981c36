WITH payouts AS ${lodgement_numbers} SELECT * FROM ${entries_of_payouts}
