WITH p2_records AS {{ page_records }}
FROM {{ distinct_p2_records }}
