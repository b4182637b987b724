-- Tokens of every landed line: split at U+0020, trailing empty tokens dropped.
WITH t AS (
  SELECT file_path, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM line_files)
SELECT file_path, line_no, CAST(i AS INTEGER) AS pos, tokens[i] AS token
FROM t, range(1, len(tokens) + 1) r(i)
