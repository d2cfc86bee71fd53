-- Without the run_date, which differs from day to day.
SELECT province,
       row_number() OVER (PARTITION BY province ORDER BY latest_year_co2e_tonnes DESC, ghgrp_id) AS line_number,
       ghgrp_id, facility_name, naics_description, latest_year_co2e_tonnes,
       format('{:,}', round(latest_year_co2e_tonnes)::BIGINT) AS co2e_text,
       if(has_p2_plan = 1, 'Yes', 'No') AS plan_text, if(has_p2_activity = 1, 'Yes', 'No') AS activity_text
FROM {{ top_emitters }}
WHERE province IS NOT NULL
