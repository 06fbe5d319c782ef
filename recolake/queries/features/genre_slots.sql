-- uses: bronze_movies
-- The slot of each genre name: its 32-bit MurmurHash3 with seed 42, modulo 1000.
WITH names AS (
    SELECT DISTINCT genre, strlen(genre) AS size, hex(encode(genre)) AS digits
    FROM (SELECT unnest(genre_list) AS genre FROM bronze_movies)
), words AS (
    SELECT genre, size, place // 4 AS word, count(*) = 4 AS is_whole,
           sum(('0x' || substr(digits, 2 * place + 1, 2))::BIGINT << (8 * (place % 4))) AS k0
    FROM (SELECT *, unnest(range(size)) AS place FROM names)
    GROUP BY ALL
), scrambled AS (
    SELECT *, k0 * 3432918353 % 4294967296 AS k1,
           ((k1 << 15) | (k1 >> 17)) * 461845907 % 4294967296 AS k
    FROM words
), folded AS (
    SELECT genre, size, coalesce(max(k) FILTER (NOT is_whole), 0) AS tail,
           list_reduce(
               list_concat([42::HUGEINT], list(k ORDER BY word) FILTER (is_whole)),
               lambda h, x: (((xor(h, x) << 13) | (xor(h, x) >> 19)) * 5 + 3864292196) % 4294967296
           ) AS h0
    FROM scrambled
    GROUP BY genre, size
), mixed AS (
    SELECT genre, xor(xor(h0, tail), size) AS h1,
           xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2,
           xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3,
           xor(h3, h3 >> 16) AS h4,
           CASE WHEN h4 < 2147483648 THEN h4 ELSE h4 - 4294967296 END AS signed
    FROM folded
)
SELECT genre, ((signed % 1000 + 1000) % 1000)::INT AS slot FROM mixed
