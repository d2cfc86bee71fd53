WITH revised AS MATERIALIZED {{ revised_reports }}
SELECT ghgrp_id, year, gas_type, quantity_tonnes, quantity_co2e_tonnes, revision_id
FROM (WITH gas_reports AS (FROM revised) FROM {{ emitted_gases }})
