SELECT province, total_co2e_tonnes, pct_with_p2_plan,
       pct_with_p2_plan / nullif(sum(pct_with_p2_plan) OVER (), 0) AS share_of_rates
FROM {{ province_summary }}
