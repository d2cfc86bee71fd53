WITH yearly AS (
    SELECT *, to_json((facility_name, npri_id, province, naics_code))::VARCHAR AS version
    FROM {{ typed_gas_reports }}
    WHERE ghgrp_id IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ghgrp_id, year ORDER BY facility_name, npri_id, province, naics_code) = 1
)
SELECT ghgrp_id, (row_number() OVER years)::INTEGER AS version_number, facility_name, npri_id, province, naics_code,
       year AS valid_from_year, lead(year) OVER years AS valid_to_year
FROM (FROM yearly QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY ghgrp_id ORDER BY year))
WINDOW years AS (PARTITION BY ghgrp_id ORDER BY year)
