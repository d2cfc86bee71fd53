SELECT file_id, cells['ghgrp_id'] AS ghgrp_id, cells['report_year'] AS report_year,
       cells['facility_name'] AS facility_name, cells['province'] AS province, cells['npri_id'] AS npri_id,
       cells['naics_code'] AS naics_code, cells['naics_description'] AS naics_description,
       cells['co2_tonnes'] AS co2_tonnes, cells['ch4_tonnes'] AS ch4_tonnes, cells['ch4_co2e'] AS ch4_co2e,
       cells['n2o_tonnes'] AS n2o_tonnes, cells['n2o_co2e'] AS n2o_co2e, cells['hfc_co2e'] AS hfc_co2e,
       cells['pfc_co2e'] AS pfc_co2e, cells['sf6_tonnes'] AS sf6_tonnes, cells['sf6_co2e'] AS sf6_co2e
FROM {{ accepted_records }}
WHERE dataset = 'gas'
