-- The raw ratings with their UTC year and month, and as `stars` if they are finite.
WITH dated AS (
    SELECT *, make_timestamp(CASE WHEN rated_at BETWEEN 0 AND 253402300799 THEN rated_at END
                             * 1000000) AS moment
    FROM ratings
)
SELECT * EXCLUDE (moment), year(moment)::INT AS rating_year, month(moment)::INT AS rating_month,
       CASE WHEN isfinite(rating) THEN rating::DOUBLE END AS stars
FROM dated
