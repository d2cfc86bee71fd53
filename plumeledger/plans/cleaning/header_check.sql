SELECT file_id, dataset, coalesce(missing_columns = '', false) AS accepted, missing_columns
FROM landed_files
LEFT JOIN (
    SELECT file_id,
           coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (place IS NULL), '') AS missing_columns
    FROM {{ header_places }} GROUP BY file_id
) USING (file_id)
