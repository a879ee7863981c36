SELECT business_date, ${header_record} AS line FROM ${sound_days}
