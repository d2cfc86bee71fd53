WITH gap AS {{ p2_gap_analysis }},
provinces AS (
    SELECT province AS picked FROM gap GROUP BY ALL ORDER BY sum(latest_year_co2e_tonnes) DESC, picked LIMIT 3
),
sectors AS (
    SELECT naics_description AS picked FROM gap GROUP BY ALL ORDER BY sum(latest_year_co2e_tonnes) DESC, picked LIMIT 5
)
SELECT ghgrp_id, facility_name, province, naics_description, latest_year_co2e_tonnes, has_p2_plan, emitter_tier
FROM gap
SEMI JOIN provinces ON province IS NOT DISTINCT FROM provinces.picked
SEMI JOIN sectors ON naics_description IS NOT DISTINCT FROM sectors.picked
