SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date,
  CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT batch_id) AS BIGINT) AS files
FROM pos_batches
GROUP BY ALL
HAVING count(*) > 1
