-- Word counts per landed file: tokens split at U+0020, trailing empty tokens dropped.
WITH t AS (
  SELECT file_path,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM line_files),
w AS (SELECT file_path, unnest(tokens) AS word FROM t)
SELECT file_path, word, count(*) AS word_count FROM w GROUP BY file_path, word
