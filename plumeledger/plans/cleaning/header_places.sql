-- Where each required column stands in each file; null if it is absent.
SELECT file_id, dataset, column_name, list_position(fields, header) AS place
FROM landed_files
JOIN {{ required_headers }} USING (dataset)
LEFT JOIN (FROM {{ file_records }} WHERE record_number = 1) USING (file_id)
