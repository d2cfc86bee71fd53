WITH facts AS (
    SELECT * REPLACE (try_cast(tonnes AS DOUBLE) AS tonnes, try_cast(co2e AS DOUBLE) AS co2e)
    FROM {{ emitted_gases }} WHERE gas_type <> 'CO2' AND quantity_tonnes IS NOT NULL
),
votes AS (
    SELECT *, co2e / nullif(tonnes, 0) AS ratio, power(10, greatest(floor(log10(abs(ratio))) - 2, 0)) AS step FROM facts
)
SELECT ghgrp_id, year, gas_type, quantity_tonnes, quantity_co2e_tonnes,
       -quantile_disc(-floor(ratio / step + 0.5) * step, 0.5) OVER (PARTITION BY year, gas_type) AS usual_factor
FROM votes
QUALIFY abs(co2e - tonnes * coalesce(usual_factor, 0)) > 1 + abs(coalesce(usual_factor, 0)) * (0.005 + 0.05 * abs(tonnes))
