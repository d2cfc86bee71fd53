SELECT match_method, count(has_p2_plan) AS record_count, count(DISTINCT ghgrp_id) AS facility_count,
       record_count / nullif(sum(record_count) OVER (), 0) AS record_share
FROM (VALUES ('id'), ('name'), ('none')) AS methods(match_method)
LEFT JOIN {{ linked_records }} USING (match_method)
GROUP BY match_method
