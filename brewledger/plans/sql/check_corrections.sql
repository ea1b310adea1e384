SELECT transaction_id, 'null_key' AS violation FROM sales_corrections WHERE transaction_id IS NULL
UNION ALL SELECT transaction_id, 'null_author' FROM sales_corrections WHERE corrected_by IS NULL
UNION ALL SELECT transaction_id, 'null_time' FROM sales_corrections WHERE corrected_at IS NULL
UNION ALL SELECT transaction_id, 'duplicate_key' FROM sales_corrections
  WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
