-- uses: long_tail
WITH bands AS (
    SELECT count(*) AS n,
           unnest(['top_1', 'top_10', 'top_2_to_10', 'top_11_to_50', 'bottom_50']) AS band,
           unnest([0, 0, n // 100, n // 10, n - n // 2]) AS skipped,
           unnest([n // 100, n // 10, n // 10, n // 2, n]) AS last_place
    FROM long_tail
    WHERE side = 'movie'
)
SELECT band, count(entity_id) AS movie_count,
       coalesce(sum(t.rating_count), 0)::BIGINT AS rating_count,
       coalesce(sum(t.rating_count) / (SELECT count(*) FROM ratings), 0) AS rating_share
FROM bands LEFT JOIN long_tail t
    ON side = 'movie' AND tail_rank > skipped AND tail_rank <= last_place
GROUP BY band
