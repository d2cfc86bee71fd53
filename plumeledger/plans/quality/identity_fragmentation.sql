WITH reports AS (FROM {{ typed_gas_reports }} WHERE ghgrp_id IS NOT NULL)
SELECT facility_count, distinct_names, greatest(distinct_names - facility_count, 0) AS name_variants,
       split_facilities, split_facilities / nullif(facility_count, 0) AS split_share
FROM (SELECT count(*) AS distinct_names FROM (SELECT DISTINCT facility_name FROM reports)),
     (
         SELECT count(*) AS facility_count, count(*) FILTER (name_keys > 1) AS split_facilities
         FROM (SELECT count(DISTINCT {{ name_key(facility_name) }}) AS name_keys FROM reports GROUP BY ghgrp_id)
     )
