-- uses: read_movies_csv, read_links_csv, read_ratings_csv
WITH kept AS (
    SELECT *, try_cast(id AS BIGINT) AS movie_id,
           try_cast(regexp_extract(runtime, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
               AS minutes
    FROM read_movies_csv
    WHERE regexp_full_match(id, '[0-9]+') AND movie_id IS NOT NULL
      AND minutes BETWEEN 30 AND 300 AND title IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY title, overview, runtime, release_date, genres) = 1
), movies AS (
    SELECT movie_id, title FROM kept WHERE trim(overview, ' ') <> ''
), targets AS (
    SELECT movie_id AS source_movie_id,
           min(try_cast(regexp_extract(tmdb_id, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT))
               AS movie_id
    FROM read_links_csv
    GROUP BY 1
)
SELECT user_id, t.movie_id, source_movie_id, rating, rated_at, title
FROM read_ratings_csv r
JOIN targets t ON r.movie_id = t.source_movie_id
JOIN movies m ON m.movie_id = t.movie_id
WHERE user_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
QUALIFY row_number() OVER (
    PARTITION BY user_id, t.movie_id
    ORDER BY rated_at DESC NULLS LAST, rating DESC, source_movie_id) = 1
