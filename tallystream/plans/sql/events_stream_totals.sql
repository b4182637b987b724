-- Twelve-hour batches of early event orders through the running total with the 24 h idle reset.
WITH orders AS (
  SELECT to_timestamp(floor(epoch(ts) / 43200) * 43200) AS batch_ts,
         'P' || json_extract_string(props, '$.k') AS product_id,
         1 + event_id % 5 AS quantity
  FROM events
  WHERE json_extract_string(props, '$.k') IS NOT NULL AND ts < TIMESTAMP '2024-01-04 00:00:00'),
sums AS (SELECT batch_ts, product_id, sum(quantity) AS quantity FROM orders GROUP BY ALL),
flagged AS (
  SELECT *, CASE WHEN lag(batch_ts) OVER w IS NULL
                   OR epoch(batch_ts) - epoch(lag(batch_ts) OVER w) > 86400 THEN 1 ELSE 0 END AS starts
  FROM sums WINDOW w AS (PARTITION BY product_id ORDER BY batch_ts)),
seg AS (SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY batch_ts) AS segment FROM flagged)
SELECT batch_ts, product_id,
       CAST(sum(quantity) OVER (PARTITION BY product_id, segment ORDER BY batch_ts) AS BIGINT) AS total_count
FROM seg
