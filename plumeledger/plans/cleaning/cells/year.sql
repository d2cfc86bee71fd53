try_cast({{ whole_number($cell) }} AS SMALLINT)::INTEGER
