SELECT DISTINCT {{ text(COLUMNS(*)) }}
FROM (
    SELECT npri_id, ghgrp_id, report_year, facility_name, province, naics_code, has_p2_plan, has_p2_activity
    FROM p2_records
)
