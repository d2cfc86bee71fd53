CASE WHEN $cell NOT IN ('', 'NA', 'N/A', 'null', 'NaN') THEN $cell END
