SELECT selection, format('{:,}', facility_count) AS facilities_text,
       format('{:,}', round(total_co2e_tonnes)::BIGINT) AS co2e_text,
       round(top_without_plan_ratio * 100, 1)::DECIMAL(20, 1) || '%' AS top_without_plan_text
FROM {{ dashboard_kpis }}
