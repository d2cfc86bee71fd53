SELECT DISTINCT *, {{ year(report_year) }} AS revised_year
FROM gas_revisions
WHERE {{ text(ghgrp_id) }} IS NOT NULL AND revised_year IS NOT NULL
