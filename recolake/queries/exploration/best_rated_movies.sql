-- uses: dated_ratings, merged_ratings
WITH means AS (
    SELECT movie_id, avg(stars) AS avg_rating, count(stars) AS rating_count
    FROM dated_ratings
    GROUP BY movie_id
    HAVING count(stars) >= 50
)
SELECT row_number() OVER (ORDER BY round(avg_rating, 9) DESC, movie_id, title NULLS LAST)::INT
           AS list_position,
       movie_id, title, avg_rating, rating_count
FROM means JOIN (SELECT DISTINCT movie_id, title FROM merged_ratings) USING (movie_id)
QUALIFY list_position <= 10
