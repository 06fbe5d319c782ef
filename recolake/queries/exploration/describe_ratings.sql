-- uses: dated_ratings
WITH cells AS (
    UNPIVOT (SELECT user_id::DOUBLE AS user_id, movie_id::DOUBLE AS movie_id, stars AS rating,
                    rated_at::DOUBLE AS rated_at
             FROM dated_ratings)
    ON COLUMNS(*)
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM unnest(['user_id', 'movie_id', 'rating', 'rated_at']) AS wanted(column_name)
LEFT JOIN cells ON name = column_name
GROUP BY column_name
