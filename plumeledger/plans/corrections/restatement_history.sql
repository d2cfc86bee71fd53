WITH revisions AS MATERIALIZED {{ revision_totals }},
originals AS (SELECT ghgrp_id, year, sum(quantity_co2e_tonnes) AS co2e FROM {{ emitted_gases }} GROUP BY ALL),
releases AS (SELECT published_at AS release, year, count(*) AS revision_count FROM revisions GROUP BY ALL),
in_force AS (
    FROM releases JOIN (FROM revisions UNION ALL BY NAME FROM originals) USING (year)
    WHERE revision_id IS NULL OR published_at <= release
    QUALIFY row_number() OVER (
        PARTITION BY release, year, ghgrp_id ORDER BY filed_at DESC NULLS LAST, revision_id DESC NULLS LAST
    ) = 1
)
SELECT release AS published_at, year, revision_count, total_co2e_tonnes,
       total_co2e_tonnes - coalesce(lag(total_co2e_tonnes) OVER (PARTITION BY year ORDER BY release), opening, 0)
           AS change_tonnes
FROM (SELECT release, year, revision_count, coalesce(sum(co2e), 0) AS total_co2e_tonnes FROM in_force GROUP BY ALL)
LEFT JOIN (SELECT year, sum(co2e) AS opening FROM originals GROUP BY ALL) USING (year)
