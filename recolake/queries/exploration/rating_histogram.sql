-- uses: dated_ratings
WITH bins AS (
    SELECT CASE WHEN min(stars) = max(stars) THEN 0.5 ELSE 0 END AS pad,
           min(stars) - pad AS lo, max(stars) + pad AS hi, unnest(range(10))::INT AS bin_index
    FROM dated_ratings
    HAVING count(stars) > 0
)
SELECT bin_index, lo + bin_index * (hi - lo) / 10 AS bin_low,
       lo + (bin_index + 1) * (hi - lo) / 10 AS bin_high, count(stars) AS rating_count
FROM bins LEFT JOIN dated_ratings ON bin_index = least(9, floor(10 * (stars - lo) / (hi - lo)))
GROUP BY ALL
