-- Every CSV record of every file as a list of fields; record 1 is the header.
SELECT file_id, generate_subscripts(records, 1) AS record_number,
       [
           CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN regexp_extract_all(',' || unnest(records), ',((?:"[^"]*"|[^",])*)', 1)
       ] AS fields
FROM (
    SELECT file_id,
           [
               regexp_replace(line, '\r$', '')
               FOR line IN regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+')
               IF line <> chr(13)
           ] AS records
    FROM landed_files
)
