-- uses: numbered_catalog
SELECT 'ratings' AS dataset, count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS duplicate_rows
FROM ratings
UNION ALL
SELECT 'movies_metadata', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM numbered_catalog))
FROM numbered_catalog
