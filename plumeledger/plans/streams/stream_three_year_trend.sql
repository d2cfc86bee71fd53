FROM {{ three_year_trend }}
