WITH revised AS MATERIALIZED {{ revised_reports }},
before AS MATERIALIZED {{ facility_dimension }},
after AS (WITH gas_reports AS (FROM revised) FROM {{ facility_dimension }}),
unchanged AS (SELECT * EXCLUDE (facility_id) FROM before INTERSECT SELECT * EXCLUDE (facility_id) FROM after)
SELECT *, 'retired' AS change_type FROM before ANTI JOIN after USING (ghgrp_id)
UNION ALL
SELECT after.* REPLACE (before.facility_id AS facility_id),
       if(after.ghgrp_id IN (SELECT ghgrp_id FROM unchanged), 'unchanged', 'updated')
FROM after JOIN before ON before.ghgrp_id = after.ghgrp_id
UNION ALL
SELECT * REPLACE ((SELECT count(*) FROM before) + row_number() OVER (ORDER BY after.facility_id) AS facility_id),
       'inserted'
FROM after ANTI JOIN before USING (ghgrp_id)
