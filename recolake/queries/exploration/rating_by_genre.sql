-- uses: merged_ratings, genre_ranking
WITH rated AS (
    SELECT genre, stars
    FROM (SELECT unnest(genre_list) AS genre, rating::DOUBLE AS stars FROM merged_ratings)
    JOIN genre_ranking USING (genre)
    WHERE genre_rank <= 12 AND isfinite(stars)
), boxes AS (
    SELECT genre, quantile_cont(stars, 0.25) AS q1, quantile_cont(stars, 0.5) AS median_rating,
           quantile_cont(stars, 0.75) AS q3
    FROM rated
    GROUP BY genre
)
SELECT genre, row_number() OVER (ORDER BY median_rating DESC, genre)::INT AS list_position,
       count(*) AS rating_count, avg(stars) AS mean_rating, q1, median_rating, q3,
       min(stars) FILTER (stars >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(stars) FILTER (stars <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM rated JOIN boxes USING (genre)
GROUP BY genre, q1, median_rating, q3
