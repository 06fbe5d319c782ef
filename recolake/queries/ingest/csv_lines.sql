-- Every record of every delivered file as a list of fields; the header is number 1.
WITH files AS (
    SELECT file_id, file_name,
           list_filter(
               list_transform(regexp_extract_all(content || chr(10), '(?:[^"\n]|"[^"]*")*\n'),
                              lambda line: regexp_replace(line, '\r?\n$', '')),
               lambda line, place: CASE WHEN file_name = 'movies_metadata.csv' THEN line <> ''
                                        ELSE place = 1 OR trim(line, ' ') <> '' END) AS lines
    FROM csv_files
    WHERE file_name IN ('ratings.csv', 'movies_metadata.csv', 'links.csv')
), lines AS (
    SELECT file_id, file_name, generate_subscripts(lines, 1) AS number, unnest(lines) AS line
    FROM files
)
SELECT file_id, file_name, number,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: nullif(
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
       ) AS fields
FROM lines
