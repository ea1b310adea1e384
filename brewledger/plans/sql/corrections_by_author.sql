SELECT corrected_by,
  CAST(count(*) AS BIGINT) AS corrections,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM landed_sales l WHERE l.transaction_id = s.transaction_id)
    AND (item IS NOT NULL OR quantity IS NOT NULL OR price_per_unit IS NOT NULL OR total_spent IS NOT NULL
         OR payment_method IS NOT NULL OR location IS NOT NULL OR transaction_date IS NOT NULL)) AS BIGINT) AS applied,
  min(corrected_at) AS first_at,
  max(corrected_at) AS last_at
FROM sales_corrections s GROUP BY corrected_by
