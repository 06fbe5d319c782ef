-- uses: bronze_movies, genre_entries, silver_synopsis_embeddings
WITH seeds AS (
    SELECT DISTINCT request_id, least(20, greatest(5, coalesce(top_k, 10))) AS k,
           unnest(liked_ids) AS movie_id
    FROM serving_requests
), entries AS (
    SELECT 'genre' AS vector_space, movie_id, slot, weight FROM genre_entries
    UNION ALL
    SELECT 'synopsis', movie_id, generate_subscripts(synopsis_embedding, 1),
           unnest(synopsis_embedding)::DOUBLE
    FROM silver_synopsis_embeddings
), movies AS (
    SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY vector_space, movie_id)) AS norm
    FROM entries
    QUALIFY norm > 0
), asked AS (
    SELECT request_id, k, vector_space, slot, sum(weight) AS total,
           sqrt(sum(total * total) OVER (PARTITION BY request_id, vector_space)) AS total_norm
    FROM seeds JOIN entries USING (movie_id)
    GROUP BY request_id, k, vector_space, slot
    QUALIFY total_norm > 0
), pairs AS (
    SELECT request_id, k, vector_space, movie_id,
           round(sum(total / total_norm * weight / norm), 9) AS similarity
    FROM asked JOIN movies USING (vector_space, slot)
    GROUP BY ALL
)
SELECT request_id, vector_space,
       row_number() OVER (
           PARTITION BY request_id, vector_space ORDER BY similarity DESC, movie_id
       )::INT AS neighbour_rank,
       movie_id, similarity, title
FROM pairs ANTI JOIN seeds USING (request_id, movie_id) JOIN bronze_movies USING (movie_id)
WHERE vector_space = 'synopsis' OR similarity > 0
QUALIFY neighbour_rank <= k
