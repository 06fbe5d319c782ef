-- uses: stream_bronze_ratings
SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating,
       avg_rating * ln(1 + rating_count) AS popularity_score
FROM stream_bronze_ratings
GROUP BY movie_id
