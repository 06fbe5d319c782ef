-- uses: numbered_catalog, merged_ratings
WITH cells AS (
    SELECT 'ratings' AS dataset, *
    FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ratings) ON COLUMNS(*))
    UNION ALL
    SELECT 'links' AS dataset, *
    FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM links) ON COLUMNS(*))
    UNION ALL
    SELECT 'movies_metadata' AS dataset, *
    FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM numbered_catalog) ON COLUMNS(*))
    UNION ALL
    SELECT 'merged_ratings' AS dataset, *
    FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM merged_ratings) ON COLUMNS(*))
), counted AS (
    SELECT dataset, name AS column_name, count(*) AS n,
           count(*) FILTER (value = '' OR (name = 'rating' AND value LIKE '%nan')) AS missing_count
    FROM cells
    GROUP BY ALL
)
SELECT dataset, column_name, missing_count,
       ((20000 * missing_count + n) // (2 * n)) / 100 AS missing_pct,
       row_number() OVER (PARTITION BY dataset ORDER BY missing_count DESC, column_name)::INT
           AS list_position
FROM counted
WHERE missing_count > 0
