SELECT naics_description, count(*) AS facility_count, sum(latest_year_co2e_tonnes) AS total_co2e_tonnes,
       avg(latest_year_co2e_tonnes) AS avg_co2e_tonnes, avg(has_p2_plan) AS pct_with_p2_plan,
       sum(three_year_emissions_trend_pct) / count(three_year_emissions_trend_pct) AS avg_3yr_trend_pct
FROM {{ enriched_facilities }}
GROUP BY ALL
