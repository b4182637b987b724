-- Keys held by two or more documents, with their count texts sorted, nulls last.
SELECT product_id, record_date, count(*) AS copies,
       list_sort(list(total_count), 'ASC', 'NULLS LAST') AS counts
FROM total_store
WHERE product_id IS NOT NULL AND record_date IS NOT NULL
GROUP BY product_id, record_date
HAVING count(*) >= 2
