WITH totals AS {{ yearly_totals }},
looking_back AS (
    SELECT now.ghgrp_id, now.year, now.total_co2e_tonnes AS total, max(earlier.total_co2e_tonnes) AS peak,
           max(earlier.year) FILTER (earlier.year <= now.year - 3) AS base_year
    FROM totals AS now JOIN totals AS earlier ON earlier.ghgrp_id = now.ghgrp_id AND earlier.year <= now.year
    GROUP BY ALL
),
with_base AS (
    SELECT *, (total::DECIMAL(38, 2) - base) * 1000000 AS change, base::DECIMAL(38, 2) * 100 AS start
    FROM looking_back
    LEFT JOIN (SELECT ghgrp_id, year AS base_year, total_co2e_tonnes AS base FROM totals) USING (ghgrp_id, base_year)
)
SELECT ghgrp_id, year, total, base_year, base, peak,
       try_cast({{ half_even_quotient([change, start]) }}::DECIMAL(30, 0) * 0.01 AS DECIMAL(10, 2)) AS trend_pct,
       CASE WHEN base <> 0 AND peak <> 0 AND start < peak THEN 'low_base' END AS trend_baseline_flag,
       year = max(year) OVER (PARTITION BY ghgrp_id) AS is_latest
FROM with_base
