-- uses: merged_ratings
SELECT rating_year, count(*) FILTER (isfinite(rating)) AS rating_count,
       avg(rating) FILTER (isfinite(rating)) AS avg_rating,
       (SELECT avg(rating) FROM merged_ratings WHERE isfinite(rating)) AS overall_mean
FROM merged_ratings
WHERE rating_year IS NOT NULL
GROUP BY rating_year
