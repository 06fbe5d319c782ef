-- uses: chronological_split, active_users
SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS seen_count
FROM chronological_split JOIN active_users USING (user_id)
WHERE split_name = 'train'
