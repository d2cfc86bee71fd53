SELECT ghgrp_id, year AS latest_year, total AS latest_year_co2e_tonnes, base_year, base AS base_co2e_tonnes,
       trend_pct AS three_year_emissions_trend_pct, trend_baseline_flag
FROM {{ trend_in_each_year }}
WHERE is_latest
