SELECT province, count(*) AS facility_count, sum(latest_year_co2e_tonnes) AS total_co2e_tonnes,
       avg(has_p2_plan) AS pct_with_p2_plan
FROM {{ enriched_facilities }}
GROUP BY ALL
