SELECT rating, count(*) AS rating_count, count(*) / sum(count(*)) OVER () AS rating_share
FROM ratings
WHERE isfinite(rating)
GROUP BY rating
