SELECT facility_id, ghgrp_id, year, gas_type, quantity_tonnes, quantity_co2e_tonnes
FROM {{ emitted_gases }} JOIN {{ facility_dimension }} USING (ghgrp_id)
