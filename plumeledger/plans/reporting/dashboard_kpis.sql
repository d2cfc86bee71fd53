WITH selections(selection) AS (VALUES ('all'), ('provinces'), ('sectors'), ('large'), ('with_plan'), ('combined')),
tested AS (
    SELECT *,
           CASE selection
               WHEN 'provinces' THEN province IN ('Averond', 'Côte-Vélune')
               WHEN 'sectors' THEN naics_description IS NULL OR naics_description = 'Bulk kiln firing'
               WHEN 'combined' THEN province = 'Brelmark'
               ELSE true
           END AS in_place,
           selection <> 'large' OR emitter_tier = 'Large emitter (25-100kt)' AS in_tier,
           CASE selection WHEN 'with_plan' THEN has_p2_plan = 1 WHEN 'combined' THEN has_p2_plan = 0 ELSE true
           END AS in_plan,
           in_place AND in_tier AND in_plan AS selected,
           in_place AND emitter_tier = 'Top emitter (100kt+)' AS is_top
    FROM selections LEFT JOIN {{ p2_gap_analysis }} ON true
)
SELECT selection, count(ghgrp_id) FILTER (selected) AS facility_count,
       sum(latest_year_co2e_tonnes) FILTER (selected) AS total_co2e_tonnes,
       sum(three_year_emissions_trend_pct) FILTER (selected)
           / count(three_year_emissions_trend_pct) FILTER (selected) AS avg_trend_pct,
       nullif(count(*) FILTER (is_top AND has_p2_plan = 0), 0) / nullif(count(*) FILTER (is_top AND in_plan), 0)
           AS top_without_plan_ratio
FROM tested
GROUP BY selection
