WITH dimension AS {{ facility_dimension }},
links AS {{ linked_records }}
SELECT 'gas' AS stage, 'input' AS metric, count(*) AS row_count FROM gas_reports
UNION ALL SELECT 'gas', 'missing_id', count(*) FROM gas_reports WHERE {{ text(ghgrp_id) }} IS NULL
UNION ALL SELECT 'gas', 'facilities', count(*) FROM dimension
UNION ALL SELECT 'gas', 'output', count(*) FROM {{ emitted_gases }}
UNION ALL SELECT 'source', 'input', count(*) FROM source_reports
UNION ALL SELECT 'source', 'orphans', count(*) FROM source_reports ANTI JOIN dimension USING (ghgrp_id)
UNION ALL SELECT 'source', 'blank_category', count(*)
          FROM source_reports SEMI JOIN dimension USING (ghgrp_id) WHERE {{ text(source_code) }} IS NULL
UNION ALL SELECT 'source', 'output', count(*) FROM {{ source_facts }}
UNION ALL SELECT 'p2', 'input', count(*) FROM p2_records
UNION ALL SELECT 'p2', 'duplicates', count(*) - (SELECT count(*) FROM links) FROM p2_records
UNION ALL SELECT 'p2', 'output', count(*) FROM links
UNION ALL SELECT 'p2', 'unlinked', count(*) FROM links WHERE match_method = 'none'
