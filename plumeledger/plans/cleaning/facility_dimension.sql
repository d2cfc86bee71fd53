SELECT row_number() OVER (ORDER BY year DESC NULLS LAST, ghgrp_id) AS facility_id,
       ghgrp_id, facility_name, npri_id, province, naics_code, naics_description, year AS last_year
FROM (
    FROM {{ typed_gas_reports }}
    WHERE ghgrp_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ghgrp_id
        ORDER BY year DESC NULLS LAST, facility_name, npri_id, province, naics_code, naics_description
    ) = 1
)
