SELECT * EXCLUDE (page_id)
FROM {{ page_records }}
WHERE page_id IN (SELECT page_id FROM {{ counted_pages }})
  AND fetch_id IN (SELECT fetch_id FROM {{ fetch_completeness }} WHERE complete)
