-- uses: read_ratings_csv
SELECT file_id, count(*) AS record_count,
       count(*) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5)
           AS valid_count,
       max(rated_at) AS last_rated_at
FROM read_ratings_csv
GROUP BY file_id
