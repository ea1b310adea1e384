-- with: feed
SELECT column_name, v AS token, CAST(count(*) AS BIGINT) AS cells
FROM (
  SELECT 'transaction_id' AS column_name, transaction_id AS v FROM pos_batches
  UNION ALL SELECT 'item', item FROM pos_batches
  UNION ALL SELECT 'quantity', quantity FROM pos_batches
  UNION ALL SELECT 'price_per_unit', price_per_unit FROM pos_batches
  UNION ALL SELECT 'total_spent', total_spent FROM pos_batches
  UNION ALL SELECT 'payment_method', payment_method FROM pos_batches
  UNION ALL SELECT 'location', location FROM pos_batches
  UNION ALL SELECT 'transaction_date', transaction_date FROM pos_batches
) WHERE v IN (SELECT token FROM tokens)
GROUP BY 1, 2
