SELECT year, count(*) AS top_emitters, count(*) FILTER (has_p2_plan IS NULL) AS no_record,
       count(*) FILTER (has_p2_plan IS NOT TRUE) AS no_plan, no_plan / top_emitters AS no_plan_share
FROM {{ yearly_totals }} ASOF LEFT JOIN {{ yearly_plans }} USING (ghgrp_id, year)
WHERE total_co2e_tonnes >= 100000
GROUP BY year
