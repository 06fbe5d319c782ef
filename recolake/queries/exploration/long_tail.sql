-- uses: dated_ratings
WITH counted AS (
    SELECT 'user' AS side, user_id AS entity_id, count(stars) AS rating_count
    FROM dated_ratings GROUP BY ALL
    UNION ALL
    SELECT 'movie', movie_id, count(stars) FROM dated_ratings GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY side ORDER BY rating_count DESC, entity_id) AS tail_rank
FROM counted
WHERE entity_id IS NOT NULL
