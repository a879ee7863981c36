SELECT lodgement_nr, ${detail_record} AS line FROM ${fitting_entries}
