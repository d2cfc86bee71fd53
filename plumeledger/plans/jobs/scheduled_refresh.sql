FROM {{ p2_gap_analysis }} ANTI JOIN {{ dimension_violations }} USING (ghgrp_id)
