-- uses: synopsis_neighbours, genre_neighbours
SELECT *, 0.7::DOUBLE AS weight FROM synopsis_neighbours
UNION ALL
SELECT *, 0.3::DOUBLE FROM genre_neighbours
