WITH per_facility AS (
    SELECT ghgrp_id, year, gas_type, sum(quantity_co2e_tonnes) AS now FROM {{ emitted_gases }}
    WHERE year IS NOT NULL GROUP BY ALL
),
split AS (
    SELECT year, gas_type, sum(before) AS previous_co2e_tonnes,
           (sum(now) - sum(before)) / nullif(sum(before), 0) * 100 AS change_pct,
           coalesce(sum(now - before), 0) AS continuing_change_tonnes,
           coalesce(sum(now) FILTER (before IS NULL), 0) AS entering_tonnes,
           coalesce(sum(before) FILTER (now IS NULL), 0) AS leaving_tonnes
    FROM per_facility
    FULL JOIN (SELECT ghgrp_id, year + 1 AS year, gas_type, now AS before FROM per_facility)
        USING (ghgrp_id, year, gas_type)
    GROUP BY ALL
    HAVING count(before) > 0
)
FROM (SELECT year, gas_type, total_co2e_tonnes FROM {{ trend_by_gas }}) LEFT JOIN split USING (year, gas_type)
