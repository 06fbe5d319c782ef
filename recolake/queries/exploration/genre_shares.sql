-- uses: genre_ranking
WITH slices AS (
    SELECT genre_rank AS slice_rank, genre, mention_count FROM genre_ranking WHERE genre_rank <= 8
    UNION ALL
    SELECT 9, 'Others', coalesce(sum(mention_count) FILTER (genre_rank > 8), 0)::BIGINT
    FROM genre_ranking
    HAVING count(*) > 0
)
SELECT *, mention_count / sum(mention_count) OVER () AS mention_share FROM slices
