-- uses: genre_names
SELECT id, genre_list FROM movies_metadata LEFT JOIN genre_names USING (genres)
