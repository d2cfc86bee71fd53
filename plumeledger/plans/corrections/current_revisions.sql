FROM {{ valid_revisions }}
QUALIFY row_number() OVER (PARTITION BY ghgrp_id, revised_year ORDER BY filed_at DESC NULLS LAST, revision_id DESC) = 1
