SELECT naics_description, row_number() OVER (ORDER BY total_co2e_tonnes DESC, naics_description) AS sector_rank,
       total_co2e_tonnes, pct_with_p2_plan
FROM {{ sector_summary }}
