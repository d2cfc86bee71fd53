WITH rejected AS {{ dimension_violations }},
gas AS {{ gas_facts }},
sources AS {{ source_facts }},
trend AS {{ three_year_trend }}
SELECT *, count(*) AS violation_count
FROM (
    SELECT 'dim_facility' AS table_name, rule, column_name, ghgrp_id FROM rejected
    UNION ALL SELECT 'fact_emissions_by_gas', 'not_null', 'year', ghgrp_id FROM gas WHERE year IS NULL
    UNION ALL SELECT 'fact_emissions_by_source', 'not_null', 'year', ghgrp_id FROM sources WHERE year IS NULL
    UNION ALL SELECT 'fact_emissions_by_source', 'length', 'source_category', ghgrp_id
              FROM sources WHERE length(source_category) > 100
    UNION ALL SELECT 'fact_emissions_by_gas', 'foreign_key', 'facility_id', ghgrp_id
              FROM gas SEMI JOIN rejected USING (ghgrp_id)
    UNION ALL SELECT 'fact_emissions_by_source', 'foreign_key', 'facility_id', ghgrp_id
              FROM sources SEMI JOIN rejected USING (ghgrp_id)
    UNION ALL SELECT 'fact_facility_enriched', 'foreign_key', 'facility_id', ghgrp_id
              FROM trend SEMI JOIN rejected USING (ghgrp_id)
    UNION ALL SELECT 'fact_facility_enriched', 'range', 'three_year_emissions_trend_pct', ghgrp_id
              FROM trend WHERE abs(latest_year_co2e_tonnes / nullif(base_co2e_tonnes, 0) - 1) * 100 >= 99999999.995
)
GROUP BY ALL
