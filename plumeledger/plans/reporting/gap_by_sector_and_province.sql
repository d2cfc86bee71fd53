SELECT ['sector_province', 'sector', 'province', 'all'][grouping(naics_description, province) + 1] AS grain,
       naics_description, province, count(*) AS top_emitters, count(*) FILTER (has_p2_plan = 0) AS no_plan,
       count(*) FILTER (lacks_record) AS no_record,
       coalesce(sum(latest_year_co2e_tonnes) FILTER (has_p2_plan = 0), 0) AS no_plan_co2e_tonnes,
       no_plan / top_emitters AS no_plan_share
FROM {{ top_emitters }}
GROUP BY CUBE (naics_description, province)
HAVING count(*) > 0
