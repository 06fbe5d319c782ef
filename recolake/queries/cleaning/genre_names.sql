-- Each distinct genre text that can be read, with its names. Single quotes become double first.
WITH requoted AS (
    SELECT genres,
           array_to_string(list_transform(
               regexp_extract_all(genres, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+|.'),
               lambda token: CASE WHEN token LIKE '''%''' THEN
                   '"' || replace(replace(token[2:-2], '\''', ''''), '"', '\"') || '"'
                   ELSE token END), '') AS text
    FROM (SELECT DISTINCT genres FROM movies_metadata)
), parsed AS (
    SELECT genres, CASE WHEN json_valid(text) THEN text END AS document FROM requoted
)
SELECT genres,
       list_filter(json_extract_string(document, '$[*].name'), lambda name: name <> '')
           AS genre_list
FROM parsed
WHERE json_type(document) = 'ARRAY'
  AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
