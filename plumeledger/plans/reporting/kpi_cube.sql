WITH gap AS {{ p2_gap_analysis }},
cells AS (
    SELECT if(grouping(province) = 0, 'P', '-') || if(grouping(naics_description) = 0, 'S', '-')
               || if(grouping(emitter_tier) = 0, 'T', '-') || if(grouping(has_p2_plan) = 0, 'L', '-') AS selected,
           province, naics_description, emitter_tier, has_p2_plan, count(*) AS facility_count,
           sum(latest_year_co2e_tonnes) AS total_co2e_tonnes,
           sum(three_year_emissions_trend_pct) / count(three_year_emissions_trend_pct) AS avg_trend_pct
    FROM gap
    GROUP BY CUBE (province, naics_description, emitter_tier, has_p2_plan)
    HAVING count(*) > 0
)
SELECT cells.*,
       nullif(count(top.ghgrp_id) FILTER (top.has_p2_plan = 0), 0)
           / nullif(count(top.ghgrp_id) FILTER (selected[4] = '-' OR top.has_p2_plan = cells.has_p2_plan), 0)
           AS top_without_plan_ratio
FROM cells
LEFT JOIN (FROM gap WHERE emitter_tier = 'Top emitter (100kt+)') AS top
    ON (selected[1] = '-' OR top.province IS NOT DISTINCT FROM cells.province)
    AND (selected[2] = '-' OR top.naics_description IS NOT DISTINCT FROM cells.naics_description)
GROUP BY ALL
