WITH delivered AS {{ accepted_records }},
gas_reports AS {{ scan_gas_files }},
source_reports AS (
    SELECT cells['ghgrp_id'] AS ghgrp_id, cells['report_year'] AS report_year, cells['source_code'] AS source_code,
           cells['source_co2e'] AS source_co2e
    FROM delivered WHERE dataset = 'source'
),
p2_records AS (
    SELECT cells['npri_id'] AS npri_id, cells['ghgrp_id'] AS ghgrp_id, cells['report_year'] AS report_year,
           cells['facility_name'] AS facility_name, cells['province'] AS province, cells['naics_code'] AS naics_code,
           cells['has_p2_plan'] AS has_p2_plan, cells['has_p2_activity'] AS has_p2_activity
    FROM delivered WHERE dataset = 'p2'
)
SELECT gap.*, coalesce(facts, 0) AS source_fact_count
FROM {{ p2_gap_analysis }} AS gap
LEFT JOIN (SELECT ghgrp_id, count(*) AS facts FROM {{ source_facts }} GROUP BY ALL) USING (ghgrp_id)
