SELECT province, row_number() OVER (ORDER BY province NULLS FIRST) AS list_position
FROM {{ facility_dimension }} JOIN {{ three_year_trend }} USING (ghgrp_id)
WHERE latest_year_co2e_tonnes >= 100000
GROUP BY province
