WITH typed AS (
    SELECT *, CASE WHEN regexp_full_match(id, '[0-9]+') THEN try_cast(id AS BIGINT) END AS movie_id,
           try_cast(regexp_extract(runtime, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
               AS minutes,
           CASE WHEN movie_id IS NULL THEN 'bad_id'
                WHEN coalesce(minutes, 0) NOT BETWEEN 30 AND 300 THEN 'bad_runtime'
                WHEN title IS NULL THEN 'no_title' END AS rejection
    FROM movies_metadata
), judged AS (
    SELECT CASE WHEN rejection IS NOT NULL THEN rejection
                WHEN row_number() OVER (
                    PARTITION BY rejection, movie_id
                    ORDER BY title, overview, runtime, release_date, genres) > 1 THEN 'duplicate'
                WHEN coalesce(trim(overview, ' '), '') = '' THEN 'no_overview'
                ELSE 'written' END AS fate
    FROM typed
)
SELECT outcome, count(fate) AS row_count, (SELECT count(*) FROM movies_metadata) AS rows_before
FROM unnest(['bad_id', 'bad_runtime', 'no_title', 'duplicate', 'no_overview', 'written'])
    AS outcomes(outcome)
LEFT JOIN judged ON fate = outcome
GROUP BY outcome
