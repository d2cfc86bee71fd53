SELECT ghgrp_id, year, total_co2e AS declared_co2e_tonnes, summed AS summed_co2e_tonnes,
       total_co2e - summed AS difference_tonnes
FROM {{ summed_reports }}
WHERE abs(total_co2e - summed) > 1
