-- uses: csv_lines
SELECT
    file_id,
    try_cast(regexp_extract(fields[1], '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS movie_id,
    fields[2] AS imdb_id,
    fields[3] AS tmdb_id
FROM csv_lines
WHERE file_name = 'links.csv' AND number > 1
