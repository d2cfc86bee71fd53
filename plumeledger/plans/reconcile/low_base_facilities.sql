SELECT ghgrp_id, facility_name, base_year, base AS base_co2e_tonnes, peak AS peak_co2e_tonnes,
       total AS latest_year_co2e_tonnes, trend_pct AS three_year_emissions_trend_pct
FROM {{ trend_in_each_year }} JOIN {{ facility_dimension }} USING (ghgrp_id)
WHERE is_latest AND trend_baseline_flag = 'low_base'
