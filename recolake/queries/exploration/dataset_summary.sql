-- uses: dated_ratings
SELECT count(*) AS total_ratings,
       count(DISTINCT user_id) AS total_users,
       count(DISTINCT movie_id) AS total_movies,
       coalesce(1 - total_ratings / nullif(total_users * total_movies, 0), 1) AS sparsity,
       count(stars) FILTER (user_id IS NOT NULL) / nullif(total_users, 0) AS avg_per_user,
       count(stars) FILTER (movie_id IS NOT NULL) / nullif(total_movies, 0) AS avg_per_movie,
       min(stars) AS min_rating, max(stars) AS max_rating, avg(stars) AS mean_rating
FROM dated_ratings
