WITH counted AS {{ counted_pages }},
checked AS (
    SELECT fetch_id, count(*) AS counted_pages, sum(json_array_length(data)) AS record_count,
           bool_or(page_start = 0) AND bool_and(
               page_start + page_length >= records_total
               OR (fetch_id, page_start + page_length) IN (SELECT (fetch_id, page_start) FROM counted)
           ) AS complete
    FROM counted GROUP BY fetch_id
),
landed AS (
    SELECT fetch_id, count(*) AS landed_pages,
           count(*) FILTER (page_id NOT IN (SELECT page_id FROM {{ good_pages }})) AS bad_pages
    FROM p2_pages GROUP BY fetch_id
)
SELECT fetch_id, landed_pages, bad_pages, coalesce(counted_pages, 0) AS counted_pages,
       coalesce(record_count, 0)::BIGINT AS record_count, coalesce(complete, false) AS complete
FROM landed LEFT JOIN checked USING (fetch_id)
