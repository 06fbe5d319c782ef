-- uses: bronze_ratings, movie_cards
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id)::INT
           AS history_rank,
       movie_id, rating, rated_at, title, release_date, genre_text
FROM bronze_ratings JOIN movie_cards USING (movie_id)
QUALIFY history_rank <= 10
