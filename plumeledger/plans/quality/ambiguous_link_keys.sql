WITH dimension AS {{ facility_dimension }},
held AS (
    SELECT 'id' AS key_type, npri_id::VARCHAR AS key_value, ghgrp_id, facility_id AS preference FROM dimension
    UNION ALL
    SELECT 'name', {{ name_key(facility_name) }}, ghgrp_id, -facility_id FROM dimension
)
SELECT key_type, key_value, count(*) AS facility_count, arg_min(ghgrp_id, preference) AS winner_ghgrp_id,
       (
           SELECT count(*) FROM {{ linked_records }}
           WHERE match_method = key_type AND if(match_method = 'id', npri_id::VARCHAR, name_key) = key_value
       ) AS record_count
FROM held
WHERE key_value <> ''
GROUP BY key_type, key_value
HAVING count(*) > 1
