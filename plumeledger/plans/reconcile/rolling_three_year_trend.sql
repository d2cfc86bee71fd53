SELECT ghgrp_id, year, total AS total_co2e_tonnes, base_year, trend_pct, trend_baseline_flag
FROM {{ trend_in_each_year }}
