SELECT claimed_ghgrp_id, ghgrp_id AS linked_ghgrp_id, match_method, count(*) AS record_count,
       claimed_ghgrp_id IN (SELECT ghgrp_id FROM {{ facility_dimension }}) AS claimed_is_facility
FROM {{ linked_records }}
WHERE claimed_ghgrp_id IS NOT NULL AND claimed_ghgrp_id IS DISTINCT FROM ghgrp_id
GROUP BY claimed_ghgrp_id, ghgrp_id, match_method
