SELECT movie_id AS source_movie_id,
       min(try_cast(regexp_extract(tmdb_id, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT))
           AS movie_id
FROM links
GROUP BY 1
