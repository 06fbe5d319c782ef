-- uses: genre_ranking
SELECT * FROM genre_ranking WHERE genre_rank <= 10
