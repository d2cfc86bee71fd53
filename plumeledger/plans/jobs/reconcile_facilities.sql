-- Without the load_timestamp, which differs from run to run.
SELECT facility_id, ghgrp_id, facility_name, province, naics_description, latest_year, latest_year_co2e_tonnes,
       three_year_emissions_trend_pct, trend_baseline_flag, has_p2_plan, has_p2_activity
FROM {{ enriched_facilities }}
