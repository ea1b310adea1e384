-- with: feed
SELECT w.transaction_id,
  CASE
    WHEN l.transaction_id IS NULL THEN 'insert'
    WHEN len(changed) > 0 THEN 'update'
    ELSE 'same'
  END AS change,
  CASE WHEN l.transaction_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE changed END AS changed_columns
FROM (
  SELECT w.*, list_filter([
      CASE WHEN w.item IS DISTINCT FROM l.item THEN 'item' END,
      CASE WHEN w.quantity IS DISTINCT FROM l.quantity THEN 'quantity' END,
      CASE WHEN w.price_per_unit IS DISTINCT FROM l.price_per_unit THEN 'price_per_unit' END,
      CASE WHEN w.total_spent IS DISTINCT FROM l.total_spent THEN 'total_spent' END,
      CASE WHEN w.payment_method IS DISTINCT FROM l.payment_method THEN 'payment_method' END,
      CASE WHEN w.location IS DISTINCT FROM l.location THEN 'location' END,
      CASE WHEN w.transaction_date IS DISTINCT FROM l.transaction_date THEN 'transaction_date' END
    ], lambda x: x IS NOT NULL) AS changed
  FROM winners w LEFT JOIN landed_sales l ON w.transaction_id = l.transaction_id
) w
LEFT JOIN landed_sales l ON w.transaction_id = l.transaction_id
