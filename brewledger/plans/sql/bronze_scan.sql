SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date
FROM landed_sales
