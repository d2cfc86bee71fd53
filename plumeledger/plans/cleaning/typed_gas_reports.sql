SELECT {{ text(ghgrp_id) }} AS ghgrp_id,
       {{ year(report_year) }} AS year,
       {{ text(facility_name) }} AS facility_name,
       {{ text(province) }} AS province,
       {{ registry_id(npri_id) }} AS npri_id,
       {{ text(naics_code) }} AS naics_code,
       {{ text(naics_description) }} AS naics_description,
       {{ quantity(COLUMNS('_tonnes$|_co2e$')) }}
FROM gas_reports
