WITH merged AS (
    SELECT ghgrp_id, has_p2_plan, has_p2_activity FROM {{ upsert_p2_documents }}
    QUALIFY row_number() OVER (
        PARTITION BY ghgrp_id ORDER BY year DESC NULLS LAST, has_p2_plan DESC, has_p2_activity DESC
    ) = 1
)
SELECT facility_id, ghgrp_id, latest_year_co2e_tonnes, emitter_tier,
       published.has_p2_plan AS old_has_p2_plan, published.has_p2_activity AS old_has_p2_activity,
       coalesce(merged.has_p2_plan::INTEGER, 0) AS has_p2_plan,
       coalesce(merged.has_p2_activity::INTEGER, 0) AS has_p2_activity
FROM {{ scheduled_refresh }} AS published
JOIN {{ facility_dimension }} USING (ghgrp_id)
LEFT JOIN merged USING (ghgrp_id)
