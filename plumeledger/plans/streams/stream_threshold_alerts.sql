SELECT ghgrp_id, year, revision_id, total_co2e_tonnes AS original_co2e_tonnes,
       try_cast(co2e AS DECIMAL(18, 2)) AS revised_co2e_tonnes,
       if(revised_co2e_tonnes >= 100000, 'entered', 'left') AS direction
FROM {{ revision_totals }}
SEMI JOIN {{ current_revisions }} USING (revision_id)
LEFT JOIN {{ yearly_totals }} USING (ghgrp_id, year)
WHERE coalesce(original_co2e_tonnes >= 100000, false) <> coalesce(revised_co2e_tonnes >= 100000, false)
