-- Word counts per batch (doc_id % 4) over document lines split at line feeds.
WITH lines AS (
  SELECT doc_id % 4 AS batch, unnest(string_split(text, chr(10))) AS value
  FROM documents WHERE text IS NOT NULL),
t AS (
  SELECT batch,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM lines),
w AS (SELECT batch, unnest(tokens) AS word FROM t)
SELECT batch, word, count(*) AS word_count FROM w GROUP BY batch, word
