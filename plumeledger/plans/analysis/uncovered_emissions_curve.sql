SELECT ghgrp_id, row_number() OVER by_size AS size_rank, latest_year_co2e_tonnes,
       sum(latest_year_co2e_tonnes) OVER by_size AS cumulative_co2e_tonnes,
       cumulative_co2e_tonnes / sum(latest_year_co2e_tonnes) OVER () AS cumulative_share
FROM {{ enriched_facilities }}
WHERE has_p2_plan = 0 AND latest_year_co2e_tonnes > 0
WINDOW by_size AS (ORDER BY latest_year_co2e_tonnes DESC, ghgrp_id)
