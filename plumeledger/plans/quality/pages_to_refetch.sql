WITH counted AS {{ counted_pages }}
SELECT fetch_id, page_start, count(page_id) AS failed_attempts
FROM (
    SELECT fetch_id, 0 AS page_start FROM p2_pages
    UNION SELECT fetch_id, page_start + page_length FROM counted WHERE page_start + page_length < records_total
    EXCEPT SELECT fetch_id, page_start FROM counted
)
LEFT JOIN p2_pages USING (fetch_id, page_start)
GROUP BY ALL
