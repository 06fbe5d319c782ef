-- uses: silver_synopsis_embeddings
WITH vectors AS (
    SELECT movie_id, synopsis_embedding::DOUBLE[] AS v
    FROM silver_synopsis_embeddings
    WHERE list_dot_product(v, v) > 0
), pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id,
           round(list_cosine_similarity(a.v, b.v), 9) AS similarity
    FROM vectors a, vectors b
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbour_id)::INT
           AS neighbour_rank,
       neighbour_id, similarity
FROM pairs
QUALIFY neighbour_rank <= 1000
