-- Stored totals whose four fields are present and whose count is a signed 64-bit digit run.
SELECT doc_id, product_id, CAST(total_count AS BIGINT) AS total_count, updated_at, record_date
FROM total_store
WHERE product_id IS NOT NULL AND total_count IS NOT NULL
  AND updated_at IS NOT NULL AND record_date IS NOT NULL
  AND regexp_full_match(total_count, '[+-]?[0-9]+')
  AND TRY_CAST(total_count AS BIGINT) IS NOT NULL
