-- Running count per word over landed files in arrival order (modified_at, then path).
WITH t AS (
  SELECT file_path,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM line_files),
w AS (SELECT file_path, unnest(tokens) AS word FROM t),
per_file AS (SELECT file_path, word, count(*) AS word_count FROM w GROUP BY file_path, word),
files AS (SELECT file_path, min(modified_at) AS modified_at FROM line_files GROUP BY file_path)
SELECT p.file_path, p.word,
       CAST(sum(p.word_count) OVER (PARTITION BY p.word ORDER BY f.modified_at, p.file_path
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS total_count
FROM per_file p JOIN files f USING (file_path)
