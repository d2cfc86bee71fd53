SELECT count(*) AS facility_count, count(*) FILTER (is_top) AS top_emitters,
       count(*) FILTER (is_top AND has_p2_plan = 0) AS no_plan, count(*) FILTER (is_top AND lacks_record) AS no_record
FROM (SELECT *, latest_year_co2e_tonnes >= 100000 AS is_top FROM {{ enriched_facilities }})
