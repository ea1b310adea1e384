-- with: feed
, first_file AS (SELECT min(batch_id) AS batch_id FROM status WHERE status = 'loaded'),
first_winners AS (
  SELECT transaction_id,
    CASE WHEN item IN (SELECT token FROM tokens) THEN NULL ELSE item END AS item,
    CASE WHEN quantity IN (SELECT token FROM tokens) THEN NULL ELSE quantity END AS quantity,
    CASE WHEN price_per_unit IN (SELECT token FROM tokens) THEN NULL ELSE price_per_unit END AS price_per_unit,
    CASE WHEN total_spent IN (SELECT token FROM tokens) THEN NULL ELSE total_spent END AS total_spent,
    CASE WHEN payment_method IN (SELECT token FROM tokens) THEN NULL ELSE payment_method END AS payment_method,
    CASE WHEN location IN (SELECT token FROM tokens) THEN NULL ELSE location END AS location,
    CASE WHEN transaction_date IN (SELECT token FROM tokens) THEN NULL ELSE transaction_date END AS transaction_date
  FROM (
    SELECT p.*, row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) AS rn
    FROM pos_batches p WHERE batch_id = (SELECT batch_id FROM first_file)
  ) WHERE rn = 1
)
SELECT l.* FROM landed_sales l
WHERE NOT EXISTS (SELECT 1 FROM first_winners w WHERE w.transaction_id = l.transaction_id)
UNION ALL SELECT * FROM first_winners
