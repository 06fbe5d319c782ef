-- uses: bronze_ratings
SELECT user_id, row_number() OVER (ORDER BY user_id) AS list_position,
       count(*) >= 5 AS hybrid_eligible
FROM bronze_ratings
GROUP BY user_id
