SELECT dataset, sha256(csv_text) AS sha256, count(*) AS delivery_count, min(file_id) AS first_file_id,
       max(file_id) AS last_file_id
FROM landed_files
WHERE file_id IN (SELECT file_id FROM {{ header_check }} WHERE accepted)
GROUP BY dataset, csv_text
HAVING count(*) > 1
