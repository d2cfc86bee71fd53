WITH facilities AS (SELECT *, {{ name_key(facility_name) }} AS name_key FROM {{ facility_dimension }}),
ids AS (SELECT npri_id, arg_min(ghgrp_id, facility_id) AS by_id FROM facilities GROUP BY npri_id),
names AS (SELECT name_key, arg_max(ghgrp_id, facility_id) AS by_name FROM facilities WHERE name_key <> '' GROUP BY ALL),
records AS (
    SELECT {{ registry_id(npri_id) }} AS npri_id, {{ year(report_year) }} AS year, facility_name, province,
           {{ name_key(facility_name) }} AS name_key, ghgrp_id AS claimed_ghgrp_id,
           has_p2_plan IS NULL AS plan_is_blank,
           coalesce(lower(has_p2_plan) = 'true', false) AS has_p2_plan,
           coalesce(lower(has_p2_activity) = 'true', false) AS has_p2_activity
    FROM {{ distinct_p2_records }}
)
SELECT coalesce(by_id, by_name) AS ghgrp_id,
       CASE WHEN by_id IS NOT NULL THEN 'id' WHEN by_name IS NOT NULL THEN 'name' ELSE 'none' END AS match_method,
       records.*
FROM records LEFT JOIN ids USING (npri_id) LEFT JOIN names USING (name_key)
