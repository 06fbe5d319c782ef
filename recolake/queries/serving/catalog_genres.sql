-- uses: bronze_movies
SELECT genre, row_number() OVER (ORDER BY genre) AS list_position
FROM (SELECT DISTINCT unnest(genre_list) AS genre FROM bronze_movies)
