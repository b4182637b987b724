-- Union of the selections ['orders'] and ['orders-web'], each of distinct records.
SELECT * FROM (SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType
               FROM order_log WHERE topic = 'orders')
UNION ALL
SELECT * FROM (SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType
               FROM order_log WHERE topic = 'orders-web')
