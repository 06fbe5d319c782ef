-- uses: chronological_split, active_users
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY rating DESC, rated_at DESC NULLS LAST, movie_id DESC
       )::INT AS positive_rank,
       movie_id, rating
FROM chronological_split JOIN active_users USING (user_id)
WHERE split_name = 'test' AND rating >= 3
QUALIFY positive_rank <= 3
