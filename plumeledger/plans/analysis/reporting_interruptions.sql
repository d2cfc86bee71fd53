WITH history AS (
    SELECT ghgrp_id, year, total_co2e_tonnes AS total, lag(total) OVER years AS previous,
           lead(total) OVER years AS next, lead(year) OVER years AS next_year
    FROM {{ yearly_totals }}
    WINDOW years AS (PARTITION BY ghgrp_id ORDER BY year)
)
SELECT ghgrp_id, 'gap' AS kind, year + 1 AS from_year, next_year - 1 AS to_year, total AS before_co2e_tonnes,
       NULL::DECIMAL(18, 2) AS dip_co2e_tonnes, next AS after_co2e_tonnes
FROM history WHERE next_year > year + 1
UNION ALL
SELECT ghgrp_id, 'dip', year, year, previous, total, next
FROM history WHERE previous > 0 AND next > 0 AND total::DECIMAL(38, 2) * 100 < least(previous, next)
