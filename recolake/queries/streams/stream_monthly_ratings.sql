-- uses: dated_ratings
SELECT rating_year, rating_month, count(*) AS rating_count, avg(stars) AS avg_rating
FROM dated_ratings
WHERE stars IS NOT NULL AND rating_year IS NOT NULL
GROUP BY ALL
