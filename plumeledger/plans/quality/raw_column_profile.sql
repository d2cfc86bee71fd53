WITH cells AS (
    SELECT 'gas_reports' AS table_name, *
    FROM (FROM (VALUES (NULL)) AS one_row(filler) LEFT JOIN (SELECT *, true AS present FROM gas_reports) ON true)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (filler, present))))
    UNION ALL
    SELECT 'source_reports', *
    FROM (FROM (VALUES (NULL)) AS one_row(filler) LEFT JOIN (SELECT *, true AS present FROM source_reports) ON true)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (filler, present))))
    UNION ALL
    SELECT 'p2_records', *
    FROM (FROM (VALUES (NULL)) AS one_row(filler) LEFT JOIN (SELECT *, true AS present FROM p2_records) ON true)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (filler, present))))
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(cell) AS missing_count,
       count(cell) FILTER (
           CASE
               WHEN column_name = 'report_year' THEN {{ year(cell) }} IS NULL
               WHEN column_name = 'npri_id' THEN {{ registry_id(cell) }} IS NULL
               WHEN regexp_matches(column_name, '_tonnes$|_co2e$') THEN {{ quantity(cell) }} IS NULL
           END
       ) AS unreadable_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length
FROM (SELECT *, {{ text(raw) }} AS cell FROM cells)
GROUP BY ALL
