-- Every raw report once for each gas it emitted.
SELECT report.*, {{ year(report_year) }} AS year,
       {{ quantity(tonnes) }} AS quantity_tonnes, {{ quantity(co2e) }} AS quantity_co2e_tonnes
FROM (
    SELECT *,
           unnest(['CO2', 'CH4', 'N2O', 'HFC', 'PFC', 'SF6']) AS gas_type,
           unnest([co2_tonnes, ch4_tonnes, n2o_tonnes, NULL, NULL, sf6_tonnes]) AS tonnes,
           unnest([co2_tonnes, ch4_co2e, n2o_co2e, hfc_co2e, pfc_co2e, sf6_co2e]) AS co2e
    FROM gas_reports
) AS report
WHERE {{ text(ghgrp_id) }} IS NOT NULL AND quantity_co2e_tonnes IS NOT NULL AND try_cast(co2e AS DOUBLE) <> 0
