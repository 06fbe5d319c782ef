-- uses: baseline_movie_scores, active_users, user_means, seen_movies
WITH best AS (
    SELECT *, unnest([1000, 2000]) AS collab_limit
    FROM (SELECT *, row_number() OVER (ORDER BY movie_bias DESC, movie_id) AS place
          FROM baseline_movie_scores)
), offered AS (
    SELECT collab_limit, user_id, movie_id, place, user_mean + movie_bias AS guess
    FROM active_users JOIN user_means USING (user_id), best
    WHERE place <= 2 * collab_limit
), standard AS (
    SELECT *,
           CASE WHEN stddev_pop(guess) OVER own < 1e-9 THEN 0
                ELSE (guess - avg(guess) OVER own) / stddev_pop(guess) OVER own
           END AS z
    FROM offered ANTI JOIN seen_movies USING (user_id, movie_id)
    WINDOW own AS (PARTITION BY collab_limit, user_id)
)
SELECT collab_limit, user_id,
       row_number() OVER (PARTITION BY collab_limit, user_id ORDER BY place)::INT AS candidate_rank,
       movie_id, guess AS predicted_rating,
       1 / (1 + exp(-greatest(-5, least(5, z)))) AS collab_score
FROM standard
QUALIFY candidate_rank <= collab_limit
