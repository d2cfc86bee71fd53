SELECT * EXCLUDE (facility_id)
FROM {{ facility_dimension }}
JOIN (SELECT ghgrp_id, count(*) AS report_count FROM gas_reports GROUP BY ALL) USING (ghgrp_id)
