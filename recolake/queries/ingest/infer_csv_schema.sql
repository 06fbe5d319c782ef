-- uses: csv_lines
WITH cells AS (
    SELECT file_id, fields,
           unnest(generate_series(
               1, CASE file_name WHEN 'ratings.csv' THEN 4 WHEN 'links.csv' THEN 3 ELSE 24 END
           )) AS place
    FROM csv_lines
    WHERE number > 1 AND (file_name <> 'movies_metadata.csv' OR len(fields) = 24)
), judged AS (
    SELECT file_id, place, count(*) AS record_count, count(*) - count(cell) AS null_count,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *'))
                     AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *')) THEN 'decimal'
                ELSE 'text' END AS inferred_type
    FROM (SELECT file_id, place, fields[place] AS cell FROM cells)
    GROUP BY file_id, place
)
SELECT file_id, place::INT AS column_position, file_name, fields[place] AS column_name,
       inferred_type, record_count, null_count
FROM judged JOIN csv_lines USING (file_id)
WHERE number = 1
