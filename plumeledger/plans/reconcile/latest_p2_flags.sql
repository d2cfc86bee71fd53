SELECT ghgrp_id, year AS p2_year, has_p2_plan, has_p2_activity, count(*) OVER (PARTITION BY ghgrp_id) AS record_count
FROM {{ linked_records }}
WHERE ghgrp_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ghgrp_id ORDER BY year DESC NULLS LAST, has_p2_plan DESC, has_p2_activity DESC
) = 1
