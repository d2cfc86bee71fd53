SELECT facility_name, province, naics_description, has_p2_plan,
       sum(latest_year_co2e_tonnes) AS total_co2e_tonnes, sum(three_year_emissions_trend_pct) AS trend_pct_sum,
       CASE WHEN trend_pct_sum IS NOT NULL THEN rank() OVER (ORDER BY trend_pct_sum DESC NULLS LAST) END AS trend_rank
FROM {{ enriched_facilities }}
GROUP BY facility_name, province, naics_description, has_p2_plan
