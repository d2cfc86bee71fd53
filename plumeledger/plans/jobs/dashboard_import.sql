SELECT * REPLACE (latest_year::BIGINT AS latest_year, latest_year_co2e_tonnes::DOUBLE AS latest_year_co2e_tonnes,
                  three_year_emissions_trend_pct::DOUBLE AS three_year_emissions_trend_pct,
                  has_p2_plan::BIGINT AS has_p2_plan, has_p2_activity = 1 AS has_p2_activity)
FROM {{ p2_gap_analysis }}
