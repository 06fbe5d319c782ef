-- uses: bronze_movies
SELECT movie_id,
       title || ' (' || coalesce(nullif(release_date, ''), 'unknown') || ') - ' || movie_id
           AS movie_label,
       row_number() OVER (ORDER BY title, movie_id) AS list_position
FROM bronze_movies
