-- uses: read_movies_csv, bronze_movies
-- The raw catalog whose index `upsert_vector_index` ends with, and each row's `change_kind`.
WITH per_file AS (
    SELECT *
    FROM read_movies_csv
    WHERE regexp_full_match(id, '[0-9]+') AND try_cast(id AS BIGINT) IS NOT NULL
      AND try_cast(regexp_extract(runtime, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
          BETWEEN 30 AND 300
      AND title IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_id, try_cast(id AS BIGINT)
        ORDER BY title, overview, runtime, release_date, genres) = 1
), winners AS (
    SELECT per_file.* EXCLUDE (file_id), try_cast(id AS BIGINT) AS movie_id
    FROM per_file JOIN csv_files USING (file_id)
    WHERE trim(overview, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY delivered_at DESC, file_id DESC) = 1
)
SELECT *, CASE WHEN movie_id IN (SELECT movie_id FROM bronze_movies) THEN 'replaced'
               ELSE 'inserted' END AS change_kind
FROM winners
UNION ALL BY NAME
SELECT *, 'kept' AS change_kind
FROM (SELECT *, try_cast(id AS BIGINT) AS movie_id FROM movies_metadata)
ANTI JOIN winners USING (movie_id)
