-- uses: bronze_ratings, bronze_movies
WITH counted AS (
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating,
           avg_rating * ln(1 + rating_count) AS popularity_score
    FROM bronze_ratings
    GROUP BY movie_id
)
SELECT *, coalesce(array_to_string(genre_list, ', '), '') AS genre_text
FROM counted JOIN bronze_movies USING (movie_id)
