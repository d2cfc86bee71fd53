SELECT ghgrp_id, year, try_cast(sum(quantity_co2e_tonnes) AS DECIMAL(18, 2)) AS total_co2e_tonnes,
       count(*) AS fact_count
FROM {{ emitted_gases }}
WHERE year IS NOT NULL
GROUP BY ALL
