-- uses: long_tail
SELECT threshold,
       count(*) FILTER (side = 'user' AND rating_count < threshold) AS cold_users,
       cold_users / nullif(count(*) FILTER (side = 'user'), 0) AS cold_user_share,
       count(*) FILTER (side = 'movie' AND rating_count < threshold) AS cold_movies,
       cold_movies / nullif(count(*) FILTER (side = 'movie'), 0) AS cold_movie_share
FROM unnest([5, 10, 20]) AS thresholds(threshold) LEFT JOIN long_tail ON true
GROUP BY threshold
