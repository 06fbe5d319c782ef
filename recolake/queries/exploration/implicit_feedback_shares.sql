SELECT CASE WHEN isfinite(rating) AND rating >= 3.5 THEN 1 ELSE 0 END AS implicit_label,
       count(*) AS row_count, count(*) / (SELECT count(*) FROM ratings) AS row_share
FROM ratings
GROUP BY implicit_label
