WITH users AS (
    SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS user_rank
    FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
), movies AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS movie_rank
    FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
)
SELECT user_id, movie_id, user_rank, movie_rank, avg(rating) AS avg_rating
FROM ratings JOIN users USING (user_id) JOIN movies USING (movie_id)
WHERE user_rank <= 40 AND movie_rank <= 40 AND isfinite(rating)
GROUP BY ALL
