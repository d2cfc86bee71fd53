SELECT ghgrp_id, facility_name, npri_id, province, naics_description, latest_year_co2e_tonnes
FROM {{ top_emitters }}
WHERE lacks_record
