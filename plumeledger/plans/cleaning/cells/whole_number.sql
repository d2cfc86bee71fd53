CASE WHEN try_cast({{ number_text($cell) }} AS DECIMAL(38, 18)) % 1 = 0 THEN try_cast($cell AS DECIMAL(38, 18)) END
