-- uses: link_targets, bronze_movies
WITH mapped AS (
    SELECT user_id, t.movie_id,
           CASE WHEN t.movie_id IS NULL THEN 'unmapped'
                WHEN user_id IS NULL OR rating IS NULL THEN 'missing_value'
                WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'out_of_range' END AS rejection
    FROM ratings r LEFT JOIN link_targets t ON r.movie_id = t.source_movie_id
), judged AS (
    SELECT CASE WHEN rejection IS NOT NULL THEN rejection
                WHEN row_number() OVER (PARTITION BY rejection, user_id, movie_id) > 1
                    THEN 'duplicate'
                WHEN movie_id NOT IN (SELECT movie_id FROM bronze_movies) THEN 'not_in_catalog'
                ELSE 'written' END AS fate
    FROM mapped
)
SELECT outcome, count(fate) AS row_count, (SELECT count(*) FROM ratings) AS rows_before
FROM unnest(['unmapped', 'missing_value', 'out_of_range', 'duplicate', 'not_in_catalog', 'written'])
    AS outcomes(outcome)
LEFT JOIN judged ON fate = outcome
GROUP BY outcome
