-- Offset range, distinct records, gaps and time range per topic partition of both archives.
WITH r AS (SELECT topic, "partition", "offset", "timestamp" FROM order_log
           UNION ALL
           SELECT topic, "partition", "offset", "timestamp" FROM message_log)
SELECT topic, "partition",
       min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM r GROUP BY topic, "partition"
