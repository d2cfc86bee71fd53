coalesce(trim(regexp_replace(
    array_to_string([
        piece
        FOR piece IN regexp_extract_all(replace(replace(lower($cell), '.', ''), ',', ''), '[\pL\pN_]+|[^\pL\pN_]+')
        IF piece NOT IN ('inc', 'ltd', 'ltee', 'ltée', 'corp', 'llc')
    ], ''),
    '[\pZ\t-\r\x85]+', ' ', 'g'), ' '), '')
