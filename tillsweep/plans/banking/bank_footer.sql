SELECT business_date, ${footer_record} AS line FROM ${sound_days}
