SELECT 'vw_p2_gap_analysis' AS view_name, count(*) AS row_count, sum(latest_year_co2e_tonnes) AS total_co2e_tonnes
FROM {{ p2_gap_analysis }}
UNION ALL SELECT 'vw_sector_summary', count(*), sum(total_co2e_tonnes) FROM {{ sector_summary }}
UNION ALL SELECT 'vw_province_summary', count(*), sum(total_co2e_tonnes) FROM {{ province_summary }}
UNION ALL SELECT 'vw_emissions_trend_by_gas', count(*), sum(total_co2e_tonnes) FROM {{ trend_by_gas }}
