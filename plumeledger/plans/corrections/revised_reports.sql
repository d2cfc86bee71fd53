WITH newest AS {{ current_revisions }}
SELECT report.*
FROM gas_reports AS report
ANTI JOIN newest ON newest.ghgrp_id = report.ghgrp_id AND revised_year = {{ year(report.report_year) }}
UNION ALL BY NAME
FROM newest WHERE NOT withdrawn
