SELECT year, count(*) FILTER (had IS NULL) AS first_seen, count(*) FILTER (NOT had AND has_p2_plan) AS adopted,
       count(*) FILTER (had AND NOT has_p2_plan) AS dropped, count(*) FILTER (had AND has_p2_plan) AS kept,
       count(*) FILTER (NOT had AND NOT has_p2_plan) AS still_without
FROM (SELECT *, lag(has_p2_plan) OVER (PARTITION BY ghgrp_id ORDER BY year) AS had FROM {{ yearly_plans }})
GROUP BY year
