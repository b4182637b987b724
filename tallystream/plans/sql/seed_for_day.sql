-- Starting totals of the first order record's UTC date; products with two rows that day are left out.
WITH day AS (SELECT strftime(min("timestamp") AT TIME ZONE 'UTC', '%Y-%m-%d') AS d FROM order_log),
typed AS (
  SELECT product_id, CAST(total_count AS BIGINT) AS total_count, record_date
  FROM total_store
  WHERE product_id IS NOT NULL AND total_count IS NOT NULL
    AND updated_at IS NOT NULL AND record_date IS NOT NULL
    AND regexp_full_match(total_count, '[+-]?[0-9]+')
    AND TRY_CAST(total_count AS BIGINT) IS NOT NULL)
SELECT product_id, max(total_count) AS total_count
FROM typed, day
WHERE record_date = day.d
GROUP BY product_id
HAVING count(*) = 1
