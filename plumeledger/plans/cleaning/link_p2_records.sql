SELECT ghgrp_id, match_method, npri_id, year, facility_name, has_p2_plan, has_p2_activity
FROM {{ linked_records }}
