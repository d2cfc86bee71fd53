-- levenshtein counts bytes, so each pair is first respelt with one ASCII character per distinct code point.
WITH links AS {{ linked_records }},
lonely AS (
    SELECT ghgrp_id, province, {{ name_key(facility_name) }} AS facility_key
    FROM {{ facility_dimension }} ANTI JOIN links USING (ghgrp_id)
),
unlinked AS (
    SELECT province, name_key AS record_key, count(*) AS record_count FROM links WHERE ghgrp_id IS NULL GROUP BY ALL
),
pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(facility_key || record_key, '')), '') AS alphabet,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS ascii
    FROM lonely JOIN unlinked USING (province)
    WHERE facility_key <> '' AND record_key <> '' AND abs(length(facility_key) - length(record_key)) <= 2
)
SELECT ghgrp_id, facility_key, record_key,
       levenshtein(translate(facility_key, alphabet, ascii), translate(record_key, alphabet, ascii))::INTEGER
           AS edit_distance,
       record_count
FROM pairs
WHERE edit_distance <= 2
