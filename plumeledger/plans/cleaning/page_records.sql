SELECT page_id, fetch_id, nullif(COLUMNS(* EXCLUDE (page_id, fetch_id)), '') AS '\0'
FROM (
    SELECT page_id, fetch_id, record ->> '$.npriID' AS npri_id, record ->> '$.ghgrpID' AS ghgrp_id,
           record ->> '$.year' AS report_year, record ->> '$.company' AS company,
           record ->> '$.facility' AS facility_name, record ->> '$.city' AS city,
           record ->> '$.province.en' AS province, record ->> '$.naics.id' AS naics_code,
           record ->> '$.naics.en' AS naics_description, record ->> '$.reportType.en' AS report_type,
           record ->> '$.hasP2Plan' AS has_p2_plan, record ->> '$.hasP2Activity' AS has_p2_activity
    FROM (SELECT page_id, fetch_id, unnest(data -> '$[*]') AS record FROM {{ good_pages }})
)
