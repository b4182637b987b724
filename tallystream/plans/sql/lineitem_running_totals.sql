-- Daily batches of shipped quantity per part through the running total with the 24 h idle reset.
WITH orders AS (
  SELECT date_trunc('day', l_shipdate) AS batch_ts, CAST(l_partkey AS VARCHAR) AS product_id,
         CAST(trunc(l_quantity) AS BIGINT) AS quantity
  FROM lineitem
  WHERE l_partkey IS NOT NULL AND l_quantity IS NOT NULL AND l_shipdate IS NOT NULL),
sums AS (SELECT batch_ts, product_id, sum(quantity) AS quantity FROM orders GROUP BY ALL),
flagged AS (
  SELECT *, CASE WHEN lag(batch_ts) OVER w IS NULL
                   OR epoch(batch_ts) - epoch(lag(batch_ts) OVER w) > 86400 THEN 1 ELSE 0 END AS starts
  FROM sums WINDOW w AS (PARTITION BY product_id ORDER BY batch_ts)),
seg AS (SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY batch_ts) AS segment FROM flagged)
SELECT batch_ts, product_id,
       CAST(sum(quantity) OVER (PARTITION BY product_id, segment ORDER BY batch_ts) AS BIGINT) AS total_count
FROM seg
