WITH totals AS MATERIALIZED {{ yearly_totals }},
known AS (SELECT ghgrp_id, year, total_co2e_tonnes AS total FROM totals WHERE total IS NOT NULL),
calendar AS (SELECT ghgrp_id, unnest(generate_series(min(year), max(year)))::INTEGER AS year FROM totals GROUP BY ghgrp_id),
flags AS (
    SELECT ghgrp_id, year, has_p2_plan, has_p2_activity FROM {{ linked_records }} WHERE year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ghgrp_id, year ORDER BY has_p2_plan DESC, has_p2_activity DESC) = 1
)
SELECT calendar.ghgrp_id, calendar.year, facility_name, province, naics_code,
       if(earlier.year = calendar.year, earlier.total, NULL) AS reported_co2e_tonnes,
       earlier.total::DOUBLE + (later.total::DECIMAL(38, 2) - earlier.total)::DOUBLE * (calendar.year - earlier.year)
           / greatest(later.year - earlier.year, 1) AS filled_co2e_tonnes,
       flags.year AS p2_year, has_p2_plan, has_p2_activity
FROM calendar
ASOF LEFT JOIN known AS earlier ON earlier.ghgrp_id = calendar.ghgrp_id AND calendar.year >= earlier.year
ASOF LEFT JOIN known AS later ON later.ghgrp_id = calendar.ghgrp_id AND calendar.year <= later.year
ASOF LEFT JOIN {{ facility_attribute_history }} AS version
    ON version.ghgrp_id = calendar.ghgrp_id AND calendar.year >= version.valid_from_year
ASOF LEFT JOIN flags ON flags.ghgrp_id = calendar.ghgrp_id AND calendar.year >= flags.year
