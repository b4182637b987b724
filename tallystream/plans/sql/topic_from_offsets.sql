-- Records of topic 'message' at or after the requested start offset of their partition.
SELECT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r.timestampType
FROM message_log r
JOIN start_offsets s ON s.topic = r.topic AND s."partition" = r."partition"
WHERE r.topic = 'message'
  AND s.start_offset <> -1
  AND (s.start_offset = -2 OR r."offset" >= s.start_offset)
