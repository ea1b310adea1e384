SELECT column_name,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_cells,
  CAST(count(*) FILTER (WHERE v = 'ERROR') AS BIGINT) AS error_cells,
  CAST(count(*) FILTER (WHERE v = 'UNKNOWN') AS BIGINT) AS unknown_cells,
  CAST(count(*) FILTER (WHERE v NOT IN ('ERROR', 'UNKNOWN')
    AND upper(regexp_replace(v, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('ERROR', 'UNKNOWN')) AS BIGINT) AS lookalike_cells,
  CAST(count(*) AS BIGINT) AS rows
FROM (
  SELECT 'item' AS column_name, item AS v FROM landed_sales
  UNION ALL SELECT 'quantity', quantity FROM landed_sales
  UNION ALL SELECT 'price_per_unit', price_per_unit FROM landed_sales
  UNION ALL SELECT 'total_spent', total_spent FROM landed_sales
  UNION ALL SELECT 'payment_method', payment_method FROM landed_sales
  UNION ALL SELECT 'location', location FROM landed_sales
  UNION ALL SELECT 'transaction_date', transaction_date FROM landed_sales
) GROUP BY column_name
