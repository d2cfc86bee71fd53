SELECT * REPLACE (coalesce(has_p2_plan::INTEGER, 0) AS has_p2_plan,
                  coalesce(has_p2_activity::INTEGER, 0) AS has_p2_activity),
       record_count IS NULL AS lacks_record
FROM {{ facility_dimension }}
LEFT JOIN {{ three_year_trend }} USING (ghgrp_id)
LEFT JOIN {{ latest_p2_flags }} USING (ghgrp_id)
