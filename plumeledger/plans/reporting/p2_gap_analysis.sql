SELECT ghgrp_id, facility_name, province, naics_description, latest_year, latest_year_co2e_tonnes,
       three_year_emissions_trend_pct, trend_baseline_flag, has_p2_plan, has_p2_activity,
       CASE WHEN latest_year_co2e_tonnes >= 100000 THEN 'Top emitter (100kt+)'
            WHEN latest_year_co2e_tonnes >= 25000 THEN 'Large emitter (25-100kt)'
            ELSE 'Reporting threshold (10-25kt)'
       END AS emitter_tier
FROM {{ enriched_facilities }}
