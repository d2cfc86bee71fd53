"""DuckDB SQL reference implementations of the exact queries, used to validate the Spark results.

They read from a ``documents`` view, favor simplicity over scalability, and assume unique IDs.
"""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i : i + 3], ' ')
                                  FOR i IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))]) AS own
    FROM (SELECT doc_id, {_WORDS} AS words FROM lowered)
), entries AS (
    SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM entries AS a JOIN entries AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(own) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

REPEATED_WORD_REMOVAL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS sequence, count(*) OVER ahead = 20 AS is_whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
           is_whole AND row_number() OVER (PARTITION BY sequence ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

REPEATED_BYTE_REMOVAL = """
WITH windows AS (
    SELECT doc_id, place, hex(bytes[place : place]) AS byte, bytes[place : place + 199] AS sequence
    FROM (SELECT doc_id, encode(text) AS bytes, unnest(generate_series(1, strlen(text))) AS place FROM documents)
), judged AS (
    SELECT doc_id, place, byte,
           octet_length(sequence) = 200 AND count(*) OVER (PARTITION BY md5_number(sequence)) > 1 AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM judged
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""
