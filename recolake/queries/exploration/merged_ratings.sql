-- uses: dated_ratings, numbered_catalog, genre_names
WITH numbered_links AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(tmdb_id, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS tmdb_id)
    FROM links
)
SELECT
    user_id, movie_id, rating, rated_at, l.imdb_id, tmdb_id, id AS catalog_id,
    title, genres, release_date,
    try_cast(regexp_extract(runtime, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS runtime,
    try_cast(regexp_extract(budget, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS budget,
    try_cast(regexp_extract(revenue, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS revenue,
    overview, coalesce(genre_list, []) AS genre_list, rating_year, rating_month,
    CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN nullif(year(try_cast(release_date AS DATE)), 0)::INT END AS release_year
FROM dated_ratings
LEFT JOIN numbered_links l USING (movie_id)
LEFT JOIN numbered_catalog ON id = tmdb_id
LEFT JOIN genre_names USING (genres)
