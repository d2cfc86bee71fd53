WITH facts AS (
    SELECT ghgrp_id, 'gas' AS breakdown, gas_type AS category, year, quantity_co2e_tonnes FROM {{ emitted_gases }}
    UNION ALL
    SELECT ghgrp_id, 'source', source_category, year, quantity_co2e_tonnes FROM {{ source_facts }}
)
SELECT facility_id, ghgrp_id, naics_code, emitter_tier, has_p2_plan, latest_year, breakdown, category,
       count(*) AS fact_count, sum(quantity_co2e_tonnes) AS total_co2e_tonnes,
       sum(quantity_co2e_tonnes) FILTER (year = latest_year) AS latest_co2e_tonnes
FROM {{ scheduled_refresh }} JOIN {{ facility_dimension }} USING (ghgrp_id) JOIN facts USING (ghgrp_id)
WHERE year IS NOT NULL AND length(category) <= 100
GROUP BY ALL
