SELECT emitter_tier, has_p2_plan, count(*) AS facility_count,
       quantile_cont(hundredths, 0.25) / 100 AS p25_trend_pct, quantile_cont(hundredths, 0.5) / 100 AS median_trend_pct,
       quantile_cont(hundredths, 0.75) / 100 AS p75_trend_pct, avg((hundredths < 0)::INTEGER) AS falling_share
FROM (SELECT *, (three_year_emissions_trend_pct * 100)::DOUBLE AS hundredths FROM {{ p2_gap_analysis }})
WHERE hundredths IS NOT NULL AND trend_baseline_flag IS NULL
GROUP BY ALL
