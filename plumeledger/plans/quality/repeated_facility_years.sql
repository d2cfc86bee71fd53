WITH reports AS {{ summed_reports }}
SELECT ghgrp_id, year, report_count, distinct_reports, total_co2e_tonnes,
       total_co2e_tonnes - distinct_total AS copied_co2e_tonnes
FROM (SELECT ghgrp_id, year, count(*) AS report_count, sum(summed) AS total_co2e_tonnes FROM reports GROUP BY ALL)
JOIN (
    SELECT ghgrp_id, year, count(*) AS distinct_reports, sum(summed) AS distinct_total
    FROM (SELECT DISTINCT * FROM reports) GROUP BY ALL
) USING (ghgrp_id, year)
WHERE report_count > 1
