WITH revised AS MATERIALIZED {{ revised_reports }}
SELECT ghgrp_id,
       CASE WHEN old.facility_id IS NULL THEN 'added' WHEN new.facility_id IS NULL THEN 'removed' ELSE 'changed'
       END AS change_type,
       old.latest_year_co2e_tonnes AS old_co2e_tonnes, old.three_year_emissions_trend_pct AS old_trend_pct,
       old.has_p2_plan AS old_has_p2_plan,
       new.latest_year_co2e_tonnes AS new_co2e_tonnes, new.three_year_emissions_trend_pct AS new_trend_pct,
       new.has_p2_plan AS new_has_p2_plan
FROM {{ enriched_facilities }} AS old
FULL JOIN (WITH gas_reports AS (FROM revised) FROM {{ enriched_facilities }}) AS new USING (ghgrp_id)
WHERE old_co2e_tonnes IS DISTINCT FROM new_co2e_tonnes
   OR old_trend_pct IS DISTINCT FROM new_trend_pct
   OR old_has_p2_plan IS DISTINCT FROM new_has_p2_plan
