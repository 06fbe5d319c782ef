-- uses: dated_ratings
WITH grid AS (
    SELECT pow(count(stars), -0.2) * stddev_samp(stars) AS h, min(stars) AS lo, max(stars) AS hi,
           unnest(range(200))::INT AS grid_index
    FROM dated_ratings
    HAVING min(stars) < max(stars)
), points AS (
    SELECT *, lo + grid_index * (hi - lo) / 199 AS grid_rating FROM grid
), curve AS (
    SELECT grid_index, grid_rating,
           avg(exp(-pow((grid_rating - stars) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS estimate
    FROM points, dated_ratings
    GROUP BY ALL
)
SELECT grid_index, grid_rating, CASE WHEN estimate < 1e-12 THEN 0 ELSE estimate END AS density
FROM curve
