-- uses: link_targets, bronze_movies, bronze_ratings
WITH everything AS (
    SELECT * FROM ratings
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at FROM rating_feed
), merged AS (
    SELECT user_id, t.movie_id, source_movie_id, rating, rated_at
    FROM everything r
    JOIN link_targets t ON r.movie_id = t.source_movie_id
    JOIN bronze_movies m ON m.movie_id = t.movie_id
    WHERE user_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, t.movie_id
        ORDER BY rated_at DESC NULLS LAST, rating DESC, source_movie_id) = 1
)
SELECT merged.*,
       CASE WHEN b.user_id IS NULL THEN 'inserted'
            WHEN b.rating = merged.rating AND b.source_movie_id = merged.source_movie_id
                 AND b.rated_at IS NOT DISTINCT FROM merged.rated_at THEN 'kept'
            ELSE 'updated' END AS change_kind
FROM merged LEFT JOIN bronze_ratings b USING (user_id, movie_id)
