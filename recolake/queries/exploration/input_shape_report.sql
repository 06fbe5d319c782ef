-- uses: merged_ratings
WITH typed AS (
    SELECT 'ratings' AS dataset, *
    FROM (UNPIVOT (SELECT count(*) AS row_count, typeof(first(COLUMNS(*))) FROM ratings)
          ON COLUMNS(* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'links' AS dataset, *
    FROM (UNPIVOT (SELECT count(*) AS row_count, typeof(first(COLUMNS(*))) FROM links)
          ON COLUMNS(* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'movies_metadata' AS dataset, *
    FROM (UNPIVOT (SELECT count(*) AS row_count, typeof(first(COLUMNS(*))) FROM movies_metadata)
          ON COLUMNS(* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'merged_ratings' AS dataset, *
    FROM (UNPIVOT (SELECT count(*) AS row_count, typeof(first(COLUMNS(*))) FROM merged_ratings)
          ON COLUMNS(* EXCLUDE (row_count)))
)
SELECT dataset, name AS column_name,
       CASE value WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>'
                  WHEN 'INTEGER' THEN 'int' ELSE lower(value) END AS data_type,
       row_count, count(*) OVER (PARTITION BY dataset)::INT AS column_count
FROM typed
