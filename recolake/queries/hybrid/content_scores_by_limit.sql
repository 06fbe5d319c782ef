-- uses: seed_movies, seen_movies, weighted_neighbours
WITH offered AS (
    SELECT user_id, seed_rank, weight, neighbour_rank, neighbour_id AS movie_id
    FROM seed_movies JOIN weighted_neighbours USING (movie_id)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, seed_rank, weight ORDER BY neighbour_rank)
                  AS place
    FROM offered ANTI JOIN seen_movies USING (user_id, movie_id)
), sums AS (
    SELECT user_id, movie_id, unnest([10, 20]) AS seed_limit,
           unnest([sum(weight / log2(place + 1)) FILTER (seed_rank <= 10),
                   sum(weight / log2(place + 1))]) AS raw_score
    FROM placed
    GROUP BY user_id, movie_id
), standard AS (
    SELECT *, count(*) OVER own AS candidate_count,
           CASE WHEN stddev_pop(raw_score) OVER own < 1e-9 THEN 0
                ELSE (raw_score - avg(raw_score) OVER own) / stddev_pop(raw_score) OVER own
           END AS z
    FROM sums
    WHERE raw_score IS NOT NULL
    WINDOW own AS (PARTITION BY seed_limit, user_id)
)
SELECT * EXCLUDE (z), 1 / (1 + exp(-greatest(-5, least(5, z)))) AS content_score FROM standard
