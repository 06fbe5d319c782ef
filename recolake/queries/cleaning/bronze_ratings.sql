-- uses: link_targets, bronze_movies
SELECT user_id, t.movie_id, source_movie_id, rating, rated_at
FROM ratings r
JOIN link_targets t ON r.movie_id = t.source_movie_id
JOIN bronze_movies m ON m.movie_id = t.movie_id
WHERE user_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
QUALIFY row_number() OVER (
    PARTITION BY user_id, t.movie_id
    ORDER BY rated_at DESC NULLS LAST, rating DESC, source_movie_id) = 1
