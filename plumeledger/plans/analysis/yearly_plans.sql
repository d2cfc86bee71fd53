SELECT ghgrp_id, year, bool_or(has_p2_plan) AS has_p2_plan
FROM {{ linked_records }}
WHERE ghgrp_id IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
