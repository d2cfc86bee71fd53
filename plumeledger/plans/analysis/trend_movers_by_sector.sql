SELECT naics_description, if(three_year_emissions_trend_pct > 0, 'rising', 'falling') AS direction,
       row_number() OVER (
           PARTITION BY naics_description, direction ORDER BY abs(three_year_emissions_trend_pct) DESC, ghgrp_id
       )::INTEGER AS mover_rank,
       ghgrp_id, facility_name, latest_year_co2e_tonnes, three_year_emissions_trend_pct
FROM {{ three_year_trend }} JOIN {{ facility_dimension }} USING (ghgrp_id)
WHERE three_year_emissions_trend_pct <> 0 AND trend_baseline_flag IS NULL
QUALIFY mover_rank <= 5
