FROM {{ enriched_facilities }} WHERE latest_year_co2e_tonnes >= 100000
