SELECT s.transaction_id, s.corrected_by, s.corrected_at, s.reason
FROM sales_corrections s
WHERE NOT EXISTS (SELECT 1 FROM landed_sales l WHERE l.transaction_id = s.transaction_id)
