-- uses: chronological_split
SELECT movie_id, count(*) AS train_count, round(avg(rating_norm), 9) AS movie_bias
FROM chronological_split
WHERE split_name = 'train'
GROUP BY movie_id
