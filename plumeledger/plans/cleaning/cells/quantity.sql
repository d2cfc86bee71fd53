try_cast(round(try_cast({{ number_text($cell) }} AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2))
