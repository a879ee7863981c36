SELECT (value::DECIMAL(18, 2) * 100)::BIGINT FROM reference_values WHERE reference_id = 'DMIN'
