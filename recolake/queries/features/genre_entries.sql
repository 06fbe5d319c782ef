-- uses: bronze_movies, genre_slots
-- The nonzero entries of the genre vectors.
WITH counted AS (
    SELECT movie_id, slot, count(*) AS tf, count(*) OVER (PARTITION BY slot) AS df
    FROM (SELECT movie_id, unnest(genre_list) AS genre FROM bronze_movies)
    JOIN genre_slots USING (genre)
    GROUP BY movie_id, slot
)
SELECT movie_id, slot, tf * ln(((SELECT count(*) FROM bronze_movies) + 1) / (df + 1)) AS weight
FROM counted
WHERE df < (SELECT count(*) FROM bronze_movies)
