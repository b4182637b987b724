-- Distinct records of the topics 'orders' and 'orders-web', all columns unchanged.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM order_log
WHERE topic IN ('orders', 'orders-web')
