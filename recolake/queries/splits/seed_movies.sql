-- uses: chronological_split, active_users
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY rating DESC, rated_at DESC NULLS LAST, movie_id
       )::INT AS seed_rank,
       movie_id, rating
FROM chronological_split JOIN active_users USING (user_id)
WHERE split_name = 'train'
QUALIFY seed_rank <= 20
