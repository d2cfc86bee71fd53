nullif(try_cast({{ whole_number($cell) }} AS BIGINT), 0)
