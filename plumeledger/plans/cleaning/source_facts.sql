SELECT facility_id, ghgrp_id, {{ year(report_year) }} AS year,
       CASE source_code
           WHEN 'EC_GeneralStationaryCombustionEmissions' THEN 'Stationary Fuel Combustion'
           WHEN 'EC_IndustrialProcessEmissions' THEN 'Industrial Process'
           WHEN 'EC_OnSiteTransportationEmissions' THEN 'On-site Transportation'
           WHEN 'EC_WasteEmissions' THEN 'Waste'
           WHEN 'EC_WastewaterEmissions' THEN 'Wastewater'
           WHEN 'EC_VentingEmissions' THEN 'Fugitives (Venting)'
           WHEN 'EC_FlaringEmissions' THEN 'Fugitives (Flaring)'
           WHEN 'EC_FugitiveEmissions' THEN 'Fugitives (Leakage)'
           WHEN 'EC_CO2BiomassCombustion' THEN 'CO2 from Biomass Combustion'
           ELSE source_code
       END AS source_category,
       {{ quantity(source_co2e) }} AS quantity_co2e_tonnes
FROM source_reports JOIN {{ facility_dimension }} USING (ghgrp_id)
WHERE {{ text(source_code) }} IS NOT NULL
