-- Every valid revision with the sum of its gas facts, null if it is withdrawn or has none.
WITH valid AS MATERIALIZED {{ valid_revisions }}
SELECT revision_id, ghgrp_id, revised_year AS year, filed_at, published_at, co2e
FROM valid
LEFT JOIN (
    WITH gas_reports AS (FROM valid WHERE NOT withdrawn)
    SELECT revision_id, sum(quantity_co2e_tonnes) AS co2e FROM {{ emitted_gases }} GROUP BY ALL
) USING (revision_id)
