SELECT rule, column_name, ghgrp_id
FROM (
    SELECT ghgrp_id,
           unnest(['not_null', 'length', 'length', 'length', 'length', 'length']) AS rule,
           unnest(['facility_name', 'facility_name', 'naics_description', 'ghgrp_id', 'province', 'naics_code'])
               AS column_name,
           unnest([facility_name IS NULL, length(facility_name) > 300, length(naics_description) > 300,
                   length(ghgrp_id) > 50, length(province) > 50, length(naics_code) > 20]) AS broken
    FROM {{ facility_dimension }}
)
WHERE broken
