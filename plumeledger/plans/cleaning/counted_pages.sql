FROM {{ good_pages }}
QUALIFY page_id = max(page_id) OVER (PARTITION BY fetch_id, page_start)
