WITH renamed AS MATERIALIZED (
    SELECT * REPLACE ('=' || nullif({{ name_key(facility_name) }}, '') AS ghgrp_id)
    FROM (SELECT {{ text(COLUMNS(*)) }} FROM gas_reports)
)
SELECT 'ghgrp_id' AS keyed_by, * FROM {{ headline_counts }}
UNION ALL
SELECT 'name', * FROM (WITH gas_reports AS (FROM renamed) FROM {{ headline_counts }})
