-- uses: csv_lines
SELECT file_id,
       fields[1] AS adult,
       fields[2] AS belongs_to_collection,
       fields[3] AS budget,
       fields[4] AS genres,
       fields[5] AS homepage,
       fields[6] AS id,
       fields[7] AS imdb_id,
       fields[8] AS original_language,
       fields[9] AS original_title,
       fields[10] AS overview,
       fields[11] AS popularity,
       fields[12] AS poster_path,
       fields[13] AS production_companies,
       fields[14] AS production_countries,
       fields[15] AS release_date,
       fields[16] AS revenue,
       fields[17] AS runtime,
       fields[18] AS spoken_languages,
       fields[19] AS status,
       fields[20] AS tagline,
       fields[21] AS title,
       fields[22] AS video,
       fields[23] AS vote_average,
       fields[24] AS vote_count
FROM csv_lines
WHERE file_name = 'movies_metadata.csv' AND number > 1 AND len(fields) = 24
