SELECT batch_id, line_no, transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, transaction_id ORDER BY line_no DESC) AS rn
  FROM pos_batches WHERE transaction_id IS NOT NULL
) WHERE rn = 1
