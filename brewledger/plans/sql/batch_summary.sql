-- with: feed
, loaded_keys AS (
  SELECT DISTINCT p.transaction_id, p.batch_id
  FROM pos_batches p JOIN status s ON p.batch_id = s.batch_id
  WHERE s.status = 'loaded' AND p.transaction_id IS NOT NULL
),
first_seen AS (
  SELECT transaction_id, batch_id,
    min(batch_id) OVER (PARTITION BY transaction_id) AS first_batch
  FROM loaded_keys
),
flags AS (
  SELECT f.batch_id,
    count(*) FILTER (WHERE l.transaction_id IS NULL AND f.batch_id = f.first_batch) AS new_keys,
    count(*) FILTER (WHERE NOT (l.transaction_id IS NULL AND f.batch_id = f.first_batch)) AS updated_keys
  FROM first_seen f LEFT JOIN landed_sales l ON f.transaction_id = l.transaction_id
  GROUP BY f.batch_id
),
distinct_keys AS (
  SELECT batch_id, count(DISTINCT transaction_id) AS distinct_keys FROM pos_batches GROUP BY batch_id
)
SELECT s.batch_id, s.file_name, s.input_rows,
  CAST(coalesce(d.distinct_keys, 0) AS BIGINT) AS distinct_keys,
  s.status,
  CAST(CASE WHEN s.status = 'loaded' THEN coalesce(g.new_keys, 0) ELSE 0 END AS BIGINT) AS new_keys,
  CAST(CASE WHEN s.status = 'loaded' THEN coalesce(g.updated_keys, 0) ELSE 0 END AS BIGINT) AS updated_keys
FROM status s
LEFT JOIN distinct_keys d ON s.batch_id = d.batch_id
LEFT JOIN flags g ON s.batch_id = g.batch_id
