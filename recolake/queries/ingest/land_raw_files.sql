SELECT file_id, file_name,
       CASE WHEN content IS NULL THEN 'skipped' ELSE 'landed' END AS status,
       strlen(content) AS size_bytes,
       sha256(content) AS sha256
FROM csv_files
WHERE file_name IN ('ratings.csv', 'movies_metadata.csv', 'links.csv')
