-- uses: link_targets, bronze_movies, bronze_ratings
WITH asked AS (
    SELECT *, least(20, greatest(5, coalesce(top_k, 10))) AS k,
           floor(epoch(requested_at) / 300)::BIGINT * 300 AS refreshed_at
    FROM serving_requests
    WHERE serve_mode = 'cold_start'
), known AS (
    SELECT user_id, movie_id, rating, rated_at, '-infinity'::DOUBLE AS arrived FROM bronze_ratings
    UNION ALL
    SELECT user_id, t.movie_id, rating, rated_at, epoch(arrived_at)
    FROM rating_feed r JOIN link_targets t ON r.movie_id = t.source_movie_id
    WHERE user_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
), held AS (
    SELECT movie_id, arrived, lead(arrived, 1, 'infinity'::DOUBLE) OVER pair AS followed,
           (max({'dated': rated_at IS NOT NULL, 'at': rated_at, 'stars': rating}) OVER pair).stars
               AS stars
    FROM known
    WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY arrived)
), popular AS (
    SELECT refreshed_at, movie_id, count(*) AS rating_count, avg(stars) AS avg_rating,
           avg_rating * ln(1 + rating_count) AS popularity_score
    FROM (SELECT DISTINCT refreshed_at FROM asked)
    JOIN held ON arrived < refreshed_at AND refreshed_at <= followed
    GROUP BY refreshed_at, movie_id
), liked AS (
    SELECT request_id, refreshed_at, unnest(liked_ids) AS movie_id FROM asked
), movie_genres AS (
    SELECT movie_id, unnest(list_distinct(genre_list)) AS genre FROM bronze_movies
), preferred AS (
    SELECT * FROM (SELECT request_id, unnest(genres) AS genre FROM asked) WHERE genre IS NOT NULL
    UNION
    SELECT request_id, genre
    FROM liked JOIN popular USING (refreshed_at, movie_id) JOIN movie_genres USING (movie_id)
), shared AS (
    SELECT request_id, movie_id, count(*) AS genres_shared
    FROM preferred JOIN movie_genres USING (genre)
    GROUP BY ALL
), candidates AS (
    SELECT *, coalesce(genres_shared, 0)::INT AS genre_overlap,
           quantile_cont(rating_count, 0.8) OVER (PARTITION BY request_id) AS bar
    FROM (SELECT request_id, k, refreshed_at FROM asked)
    JOIN popular USING (refreshed_at)
    JOIN (SELECT movie_id, title FROM bronze_movies) USING (movie_id)
    ANTI JOIN liked USING (request_id, movie_id)
    LEFT JOIN shared USING (request_id, movie_id)
)
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY genre_overlap DESC, round(popularity_score, 9) DESC,
                    round(avg_rating, 9) DESC, rating_count DESC, title, movie_id
       )::INT AS rec_rank,
       refreshed_at, movie_id, genre_overlap, rating_count, popularity_score
FROM candidates
WHERE genre_overlap > 0 OR rating_count >= round(bar, 9)
   OR request_id NOT IN (SELECT request_id FROM preferred)
QUALIFY rec_rank <= k
