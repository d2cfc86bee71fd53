SELECT ghgrp_id, if(facility_id IS NULL, 'orphans', 'blank_category') AS outcome, count(*) AS row_count,
       sum({{ quantity(source_co2e) }}) AS co2e_tonnes
FROM (SELECT {{ text(COLUMNS(*)) }} FROM source_reports) LEFT JOIN {{ facility_dimension }} USING (ghgrp_id)
WHERE facility_id IS NULL OR source_code IS NULL
GROUP BY ALL
