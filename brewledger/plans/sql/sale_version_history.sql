-- with: feed
, applied AS (
  SELECT v.batch_id, v.transaction_id, CASE WHEN v.item IN (SELECT token FROM tokens) THEN NULL ELSE v.item END AS item,
         CASE WHEN v.quantity IN (SELECT token FROM tokens) THEN NULL ELSE v.quantity END AS quantity,
         CASE WHEN v.price_per_unit IN (SELECT token FROM tokens) THEN NULL ELSE v.price_per_unit END AS price_per_unit,
         CASE WHEN v.total_spent IN (SELECT token FROM tokens) THEN NULL ELSE v.total_spent END AS total_spent,
         CASE WHEN v.payment_method IN (SELECT token FROM tokens) THEN NULL ELSE v.payment_method END AS payment_method,
         CASE WHEN v.location IN (SELECT token FROM tokens) THEN NULL ELSE v.location END AS location,
         CASE WHEN v.transaction_date IN (SELECT token FROM tokens) THEN NULL ELSE v.transaction_date END AS transaction_date
  FROM valid_lines v
  WHERE NOT EXISTS (SELECT 1 FROM valid_lines later WHERE later.batch_id = v.batch_id
                    AND later.transaction_id = v.transaction_id AND later.line_no > v.line_no)
  UNION ALL
  SELECT NULL, transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date
  FROM landed_sales
),
fingerprints AS (
  SELECT *, to_json([item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date]) AS print FROM applied
),
changes AS (
  SELECT *, lag(print) OVER (PARTITION BY transaction_id ORDER BY batch_id NULLS FIRST) AS earlier FROM fingerprints
)
SELECT transaction_id, row_number() OVER w AS version, item, quantity, price_per_unit, total_spent, payment_method, location,
       transaction_date, batch_id AS from_batch, lead(batch_id) OVER w AS to_batch
FROM changes WHERE earlier IS DISTINCT FROM print
WINDOW w AS (PARTITION BY transaction_id ORDER BY batch_id NULLS FIRST)
