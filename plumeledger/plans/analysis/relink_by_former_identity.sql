WITH borne AS (
    SELECT ghgrp_id, npri_id, {{ name_key(facility_name) }} AS name_key
    FROM {{ typed_gas_reports }} WHERE ghgrp_id IS NOT NULL
),
ids AS (SELECT npri_id, min(ghgrp_id) AS by_id FROM borne GROUP BY ALL HAVING count(DISTINCT ghgrp_id) = 1),
names AS (
    SELECT name_key, min(ghgrp_id) AS by_name FROM borne WHERE name_key <> ''
    GROUP BY ALL HAVING count(DISTINCT ghgrp_id) = 1
)
SELECT npri_id, name_key, coalesce(by_id, by_name) AS ghgrp_id,
       if(by_id IS NULL, 'former_name', 'former_id') AS match_method, record_count
FROM (SELECT npri_id, name_key, count(*) AS record_count FROM {{ linked_records }} WHERE ghgrp_id IS NULL GROUP BY ALL)
LEFT JOIN ids USING (npri_id)
LEFT JOIN names USING (name_key)
WHERE by_id IS NOT NULL OR by_name IS NOT NULL
