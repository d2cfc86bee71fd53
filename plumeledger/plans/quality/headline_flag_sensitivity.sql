WITH newest AS (
    FROM {{ linked_records }} QUALIFY year IS NOT DISTINCT FROM max(year) OVER (PARTITION BY ghgrp_id)
),
top AS (
    SELECT bool_or(has_p2_plan) AS standard, bool_or(has_p2_plan OR plan_is_blank) AS blank_is_plan,
           bool_and(has_p2_plan) AS unanimous
    FROM {{ three_year_trend }} LEFT JOIN newest USING (ghgrp_id)
    WHERE latest_year_co2e_tonnes >= 100000
    GROUP BY ghgrp_id
)
SELECT 'standard' AS reading, count(*) AS top_emitters, count(*) FILTER (standard IS NOT TRUE) AS no_plan FROM top
UNION ALL SELECT 'blank_is_plan', count(*), count(*) FILTER (blank_is_plan IS NOT TRUE) FROM top
UNION ALL SELECT 'unanimous', count(*), count(*) FILTER (unanimous IS NOT TRUE) FROM top
