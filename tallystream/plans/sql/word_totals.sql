-- Occurrences of each token over all landed lines and the number of files holding it.
WITH t AS (
  SELECT file_path,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM line_files),
w AS (SELECT file_path, unnest(tokens) AS word FROM t)
SELECT word, count(*) AS word_count, count(DISTINCT file_path) AS files
FROM w GROUP BY word
