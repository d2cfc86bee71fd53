SELECT ghgrp_id, year, total_co2e_tonnes AS gas_co2e_tonnes, source_co2e_tonnes,
       source_co2e_tonnes - total_co2e_tonnes AS difference_tonnes,
       CASE
           WHEN total_co2e_tonnes IS NULL THEN 'no_gas'
           WHEN source_co2e_tonnes IS NULL THEN 'no_source'
           WHEN abs(difference_tonnes) <= 1 THEN 'agree'
           ELSE 'differ'
       END AS outcome
FROM {{ yearly_totals }}
FULL JOIN (
    SELECT ghgrp_id, year,
           sum(quantity_co2e_tonnes) FILTER (source_category <> 'CO2 from Biomass Combustion') AS source_co2e_tonnes
    FROM {{ source_facts }} GROUP BY ALL
) USING (ghgrp_id, year)
WHERE year >= 2022
