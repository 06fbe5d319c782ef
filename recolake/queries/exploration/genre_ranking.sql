-- uses: merged_ratings
SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS genre_rank,
       genre, count(*) AS mention_count
FROM (SELECT unnest(genre_list) AS genre FROM merged_ratings)
GROUP BY genre
