-- Hourly batches of orders rendered from events; running total per product; last total per UTC day.
WITH orders AS (
  SELECT date_trunc('hour', ts) AS batch_ts,
         'P' || json_extract_string(props, '$.k') AS product_id,
         1 + event_id % 5 AS quantity
  FROM events WHERE json_extract_string(props, '$.k') IS NOT NULL AND ts IS NOT NULL),
sums AS (SELECT batch_ts, product_id, sum(quantity) AS quantity FROM orders GROUP BY ALL),
run AS (
  SELECT batch_ts, product_id,
         sum(quantity) OVER (PARTITION BY product_id ORDER BY batch_ts) AS total_count
  FROM sums)
SELECT product_id, strftime(batch_ts, '%Y-%m-%d') AS record_date,
       CAST(arg_max(total_count, batch_ts) AS BIGINT) AS total_count
FROM run GROUP BY ALL
