WITH RECURSIVE ties AS MATERIALIZED (
    FROM (
        SELECT DISTINCT {{ text(ghgrp_id) }} AS ghgrp_id, {{ registry_id(npri_id) }} AS npri_id
        FROM (SELECT ghgrp_id, npri_id FROM gas_reports UNION SELECT ghgrp_id, npri_id FROM p2_records)
    )
    WHERE ghgrp_id IS NOT NULL AND npri_id IS NOT NULL
),
facilities AS MATERIALIZED (SELECT ghgrp_id FROM {{ facility_dimension }}),
reach(ghgrp_id, reached) AS (
    SELECT ghgrp_id, ghgrp_id FROM facilities
    UNION
    SELECT reach.ghgrp_id, far.ghgrp_id
    FROM reach JOIN ties AS near ON near.ghgrp_id = reached JOIN ties AS far ON far.npri_id = near.npri_id
)
SELECT reach.ghgrp_id, min(facilities.ghgrp_id) AS component_id,
       count(DISTINCT facilities.ghgrp_id) AS facility_count, count(DISTINCT npri_id) AS npri_id_count
FROM reach
LEFT JOIN facilities ON facilities.ghgrp_id = reached
LEFT JOIN ties ON ties.ghgrp_id = reached
GROUP BY reach.ghgrp_id
