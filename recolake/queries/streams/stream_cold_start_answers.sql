-- uses: serve_cold_start
SELECT request_id, rec_rank, movie_id, genre_overlap, popularity_score FROM serve_cold_start
