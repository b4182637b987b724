-- Every landed line with the number of its file in arrival order (modified_at, then path).
WITH files AS (
  SELECT file_path, min(modified_at) AS modified_at FROM line_files GROUP BY file_path),
numbered AS (
  SELECT file_path, row_number() OVER (ORDER BY modified_at, file_path) AS batch_no FROM files)
SELECT l.file_path, l.line_no, CAST(n.batch_no AS BIGINT) AS batch_no, l.value
FROM line_files l JOIN numbered n USING (file_path)
