-- uses: csv_lines
SELECT
    file_id,
    try_cast(regexp_extract(fields[1], '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS user_id,
    try_cast(regexp_extract(fields[2], '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS movie_id,
    try_cast(regexp_extract(fields[3], '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS FLOAT) AS rating,
    try_cast(regexp_extract(fields[4], '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS rated_at
FROM csv_lines
WHERE file_name = 'ratings.csv' AND number > 1
