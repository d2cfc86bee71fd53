SELECT year, naics_description, source_category, sum(quantity_co2e_tonnes) AS total_co2e_tonnes,
       count(DISTINCT ghgrp_id) AS facility_count,
       total_co2e_tonnes / nullif(sum(total_co2e_tonnes) OVER (PARTITION BY year, naics_description), 0) AS sector_share
FROM {{ source_facts }} JOIN {{ facility_dimension }} USING (ghgrp_id)
WHERE year IS NOT NULL
GROUP BY year, naics_description, source_category
