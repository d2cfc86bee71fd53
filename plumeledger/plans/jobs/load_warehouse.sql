WITH rejected AS (SELECT ghgrp_id FROM {{ dimension_violations }}),
offered AS (
    SELECT 'dim_facility' AS table_name, ghgrp_id, NULL::DECIMAL(18, 2) AS co2e, true AS sound
    FROM {{ facility_dimension }}
    UNION ALL
    SELECT 'fact_emissions_by_gas', ghgrp_id, quantity_co2e_tonnes, year IS NOT NULL FROM {{ emitted_gases }}
    UNION ALL
    SELECT 'fact_emissions_by_source', ghgrp_id, quantity_co2e_tonnes,
           year IS NOT NULL AND length(source_category) <= 100
    FROM {{ source_facts }}
)
SELECT table_name, count(*) FILTER (loaded) AS loaded_rows, count(*) FILTER (NOT loaded) AS rejected_rows,
       count(DISTINCT ghgrp_id) FILTER (loaded) AS facility_count, sum(co2e) FILTER (loaded) AS total_co2e_tonnes
FROM (VALUES ('dim_facility'), ('fact_emissions_by_gas'), ('fact_emissions_by_source')) AS tables(table_name)
LEFT JOIN (SELECT *, sound AND ghgrp_id NOT IN (FROM rejected) AS loaded FROM offered) USING (table_name)
GROUP BY table_name
