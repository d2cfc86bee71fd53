SELECT year, gas_type, sum(quantity_co2e_tonnes) AS total_co2e_tonnes,
       count(DISTINCT ghgrp_id) AS reporting_facility_count
FROM {{ emitted_gases }}
WHERE year IS NOT NULL
GROUP BY ALL
