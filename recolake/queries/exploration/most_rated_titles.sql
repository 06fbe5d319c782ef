-- uses: merged_ratings
WITH counted AS (
    SELECT title, count(*) FILTER (isfinite(rating)) AS rating_count
    FROM merged_ratings
    WHERE title IS NOT NULL
    GROUP BY title
)
SELECT row_number() OVER (ORDER BY rating_count DESC, title)::INT AS title_rank, *
FROM counted
QUALIFY title_rank <= 10
