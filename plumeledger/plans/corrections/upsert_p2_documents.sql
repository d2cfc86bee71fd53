WITH download AS MATERIALIZED {{ fetch_p2_extract }},
arrived AS (
    FROM (WITH p2_records AS (FROM download) FROM {{ linked_records }})
    WHERE npri_id IS NOT NULL AND year IS NOT NULL
)
SELECT ghgrp_id, npri_id, year, has_p2_plan, has_p2_activity, 'extract' AS origin
FROM {{ linked_records }} ANTI JOIN arrived USING (npri_id, year)
UNION ALL
SELECT ghgrp_id, npri_id, year, has_p2_plan, has_p2_activity, 'download' FROM arrived
