-- uses: long_tail
WITH bins AS (
    SELECT side, avg(rating_count) AS mean_count, median(rating_count) AS median_count,
           CASE WHEN min(rating_count) = max(rating_count) THEN 0.5::DOUBLE ELSE 0 END AS pad,
           min(rating_count) - pad AS lo, max(rating_count) + pad AS hi,
           unnest(range(60))::INT AS bin_index
    FROM long_tail
    GROUP BY side
)
SELECT bins.side, bin_index, lo + bin_index * (hi - lo) / 60 AS bin_low,
       lo + (bin_index + 1) * (hi - lo) / 60 AS bin_high, count(entity_id) AS entity_count,
       mean_count, median_count
FROM bins LEFT JOIN long_tail t
    ON t.side = bins.side AND bin_index = least(59, floor(60 * (rating_count - lo) / (hi - lo)))
GROUP BY ALL
