WITH gap AS (
    SELECT *, province IN ('Averond', 'Dunvarrek') AS in_province, emitter_tier = 'Top emitter (100kt+)' AS in_tier,
           has_p2_plan = 0 AS in_plan
    FROM {{ p2_gap_analysis }}
)
SELECT slicer, slicer_value, count(*) AS facility_count
FROM (
    SELECT 'province' AS slicer, province AS slicer_value FROM gap WHERE in_tier AND in_plan
    UNION ALL SELECT 'naics_description', naics_description FROM gap WHERE in_province AND in_tier AND in_plan
    UNION ALL SELECT 'emitter_tier', emitter_tier FROM gap WHERE in_province AND in_plan
    UNION ALL SELECT 'has_p2_plan', has_p2_plan::VARCHAR FROM gap WHERE in_province AND in_tier
)
GROUP BY ALL
