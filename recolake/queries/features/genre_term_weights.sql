-- uses: bronze_movies
SELECT movie_id, genre, count(*)::INT AS term_count,
       count(*) OVER (PARTITION BY genre) AS movie_count,
       term_count * ln(((SELECT count(*) FROM bronze_movies) + 1) / (movie_count + 1)) AS weight
FROM (SELECT movie_id, unnest(genre_list) AS genre FROM bronze_movies)
GROUP BY movie_id, genre
