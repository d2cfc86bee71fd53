-- The records of accepted files, each as a map from column name to text.
SELECT file_id, dataset, map(names, [{{ text(fields[place]) }} FOR place IN places]) AS cells
FROM {{ file_records }}
JOIN (
    SELECT file_id, dataset, list(column_name ORDER BY column_name) AS names, list(place ORDER BY column_name) AS places
    FROM {{ header_places }} GROUP BY ALL HAVING count(place) = count(*)
) USING (file_id)
WHERE record_number > 1
