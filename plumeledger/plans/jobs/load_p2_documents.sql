SELECT facility_id, ghgrp_id, links.npri_id, year, has_p2_plan, has_p2_activity
FROM {{ linked_records }} AS links LEFT JOIN {{ facility_dimension }} USING (ghgrp_id)
