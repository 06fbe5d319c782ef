-- uses: popular_movies, movie_cards
WITH asked AS (
    SELECT *, least(20, greatest(5, coalesce(top_k, 10))) AS k
    FROM serving_requests
    WHERE serve_mode = 'cold_start'
), liked AS (
    SELECT request_id, unnest(liked_ids) AS movie_id FROM asked
), movie_genres AS (
    SELECT movie_id, unnest(list_distinct(genre_list)) AS genre FROM popular_movies
), preferred AS (
    SELECT * FROM (SELECT request_id, unnest(genres) AS genre FROM asked) WHERE genre IS NOT NULL
    UNION
    SELECT request_id, genre FROM liked JOIN movie_genres USING (movie_id)
), shared AS (
    SELECT request_id, movie_id, count(*) AS genres_shared
    FROM preferred JOIN movie_genres USING (genre)
    GROUP BY ALL
), candidates AS (
    SELECT *, coalesce(genres_shared, 0)::INT AS genre_overlap,
           quantile_cont(rating_count, 0.8) OVER (PARTITION BY request_id) AS bar
    FROM (SELECT request_id, k, movie_id, rating_count, avg_rating, popularity_score, title
          FROM asked, popular_movies)
    ANTI JOIN liked USING (request_id, movie_id)
    LEFT JOIN shared USING (request_id, movie_id)
), answers AS (
    SELECT request_id,
           row_number() OVER (
               PARTITION BY request_id
               ORDER BY genre_overlap DESC, round(popularity_score, 9) DESC,
                        round(avg_rating, 9) DESC, rating_count DESC, title, movie_id
           )::INT AS rec_rank,
           movie_id, genre_overlap, popularity_score
    FROM candidates
    WHERE genre_overlap > 0 OR rating_count >= round(bar, 9)
       OR request_id NOT IN (SELECT request_id FROM preferred)
    QUALIFY rec_rank <= k
)
SELECT * FROM answers JOIN movie_cards USING (movie_id)
