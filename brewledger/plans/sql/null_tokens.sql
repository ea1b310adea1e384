-- with: feed
SELECT batch_id, line_no,
  CASE WHEN transaction_id IN (SELECT token FROM tokens) THEN NULL ELSE transaction_id END AS transaction_id,
  CASE WHEN item IN (SELECT token FROM tokens) THEN NULL ELSE item END AS item,
  CASE WHEN quantity IN (SELECT token FROM tokens) THEN NULL ELSE quantity END AS quantity,
  CASE WHEN price_per_unit IN (SELECT token FROM tokens) THEN NULL ELSE price_per_unit END AS price_per_unit,
  CASE WHEN total_spent IN (SELECT token FROM tokens) THEN NULL ELSE total_spent END AS total_spent,
  CASE WHEN payment_method IN (SELECT token FROM tokens) THEN NULL ELSE payment_method END AS payment_method,
  CASE WHEN location IN (SELECT token FROM tokens) THEN NULL ELSE location END AS location,
  CASE WHEN transaction_date IN (SELECT token FROM tokens) THEN NULL ELSE transaction_date END AS transaction_date
FROM pos_batches
