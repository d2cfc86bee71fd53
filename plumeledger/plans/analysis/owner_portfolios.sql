WITH sites AS (SELECT DISTINCT ghgrp_id, npri_id, facility_name FROM {{ linked_records }}),
claims AS (
    SELECT *, {{ name_key(company) }} AS owner_key
    FROM (
        SELECT {{ registry_id(npri_id) }} AS npri_id, {{ year(report_year) }} AS year,
               {{ text(facility_name) }} AS facility_name, {{ text(company) }} AS company
        FROM p2_records
    )
),
owners AS (
    SELECT ghgrp_id, owner_key
    FROM claims JOIN sites ON sites.npri_id IS NOT DISTINCT FROM claims.npri_id
                          AND sites.facility_name IS NOT DISTINCT FROM claims.facility_name
    WHERE owner_key <> ''
    QUALIFY row_number() OVER (PARTITION BY ghgrp_id ORDER BY year DESC NULLS LAST, owner_key) = 1
)
SELECT owner_key, count(*) AS facility_count,
       count(*) FILTER (latest_year_co2e_tonnes >= 100000) AS top_emitters,
       count(*) FILTER (latest_year_co2e_tonnes >= 100000 AND has_p2_plan = 0) AS top_without_plan,
       coalesce(sum(latest_year_co2e_tonnes), 0) AS total_co2e_tonnes,
       coalesce(sum(latest_year_co2e_tonnes) FILTER (has_p2_plan = 0), 0) AS uncovered_co2e_tonnes
FROM {{ enriched_facilities }} LEFT JOIN owners USING (ghgrp_id)
GROUP BY owner_key
