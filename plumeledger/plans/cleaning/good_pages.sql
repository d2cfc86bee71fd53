SELECT page_id, fetch_id, page_start, page_length,
       try_cast(body ->> 'recordsTotal' AS BIGINT) AS records_total, body -> 'data' AS data
FROM (SELECT *, CASE WHEN json_valid(body_json) THEN body_json END::JSON AS body FROM p2_pages)
WHERE http_status = 200
  AND json_type(body, '$.recordsTotal') IN ('BIGINT', 'UBIGINT')
  AND json_type(body, '$.data') = 'ARRAY'
