-- uses: bronze_ratings
SELECT user_id, count(*) AS interaction_count, max(rated_at) AS last_rated_at
FROM bronze_ratings
GROUP BY user_id
HAVING count(*) >= 5
