-- uses: dated_ratings
SELECT count(*) AS total_rows, avg(stars) AS mean_rating, median(stars) AS median_rating,
       count(*) FILTER (stars >= 4) / nullif(count(*), 0) AS high_share,
       count(*) FILTER (stars <= 2) / nullif(count(*), 0) AS low_share
FROM dated_ratings
