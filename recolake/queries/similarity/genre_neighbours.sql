-- uses: genre_entries
WITH unit AS (
    SELECT movie_id, slot, weight / sqrt(sum(weight * weight) OVER (PARTITION BY movie_id)) AS w
    FROM genre_entries
), pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, round(sum(a.w * b.w), 9) AS similarity
    FROM unit a JOIN unit b USING (slot)
    GROUP BY ALL
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbour_id)::INT
           AS neighbour_rank,
       neighbour_id, similarity
FROM pairs
WHERE similarity > 0
QUALIFY neighbour_rank <= 1000
