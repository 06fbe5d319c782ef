-- uses: bronze_ratings
SELECT user_id, movie_id, rating, rated_at,
       count(*) OVER (PARTITION BY user_id) AS user_event_count,
       row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS FIRST, movie_id) AS row_num,
       greatest(1, least(user_event_count - 1, user_event_count * 4 // 5)) AS eval_cutoff,
       CASE WHEN row_num <= eval_cutoff THEN 'train' ELSE 'test' END AS split_name,
       avg(rating) OVER (PARTITION BY user_id) AS user_mean,
       rating - user_mean AS rating_norm
FROM bronze_ratings
