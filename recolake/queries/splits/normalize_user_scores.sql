-- uses: bronze_ratings
WITH standard AS (
    SELECT *,
           CASE WHEN stddev_pop(rating) OVER own < 1e-9 THEN 0
                ELSE (rating - avg(rating) OVER own) / stddev_pop(rating) OVER own
           END AS z
    FROM bronze_ratings
    WINDOW own AS (PARTITION BY user_id)
)
SELECT user_id, movie_id, rating, 1 / (1 + exp(-greatest(-5, least(5, z)))) AS scaled_score
FROM standard
