SELECT ghgrp_id, facility_name, province, naics_description, latest_year, latest_year_co2e_tonnes, has_p2_activity
FROM {{ top_emitters }}
WHERE has_p2_plan = 0
