-- The catalog rows whose id is a number, with that number as the id.
SELECT * FROM (
    SELECT * REPLACE (
        try_cast(regexp_extract(id, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS id)
    FROM movies_metadata
)
WHERE id IS NOT NULL
