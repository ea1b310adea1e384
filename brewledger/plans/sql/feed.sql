tokens AS (
  SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN', '-NaN', '-nan', '#N/A',
                 '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS token
),
titles AS (
  SELECT batch_id, file_name, received_at,
         list_transform(string_split(header_line, ','),
                        lambda t: replace(lower(regexp_replace(t, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' ', '_')) AS cols
  FROM feed_files
),
file_lines AS (
  SELECT batch_id,
         count(*) AS input_rows,
         count(*) FILTER (WHERE transaction_id IS NULL
                          OR regexp_full_match(transaction_id, '[\s\p{Z}]*')
                          OR transaction_id IN (SELECT token FROM tokens)) AS bad_keys
  FROM pos_batches GROUP BY batch_id
),
status AS (
  SELECT t.batch_id, t.file_name, t.received_at, CAST(coalesce(l.input_rows, 0) AS BIGINT) AS input_rows,
         CASE
           WHEN NOT list_has_all(t.cols, ['transaction_id', 'item', 'quantity', 'price_per_unit', 'total_spent',
                                          'payment_method', 'location', 'transaction_date']) THEN 'missing_columns'
           WHEN coalesce(l.input_rows, 0) = 0 THEN 'empty'
           WHEN l.bad_keys > 0 THEN 'invalid_key'
           ELSE 'loaded'
         END AS status
  FROM titles t LEFT JOIN file_lines l ON t.batch_id = l.batch_id
),
valid_lines AS (
  SELECT p.* FROM pos_batches p JOIN status s ON p.batch_id = s.batch_id WHERE s.status = 'loaded'
),
winners AS (
  SELECT batch_id, line_no, transaction_id,
         CASE WHEN item IN (SELECT token FROM tokens) THEN NULL ELSE item END AS item,
         CASE WHEN quantity IN (SELECT token FROM tokens) THEN NULL ELSE quantity END AS quantity,
         CASE WHEN price_per_unit IN (SELECT token FROM tokens) THEN NULL ELSE price_per_unit END AS price_per_unit,
         CASE WHEN total_spent IN (SELECT token FROM tokens) THEN NULL ELSE total_spent END AS total_spent,
         CASE WHEN payment_method IN (SELECT token FROM tokens) THEN NULL ELSE payment_method END AS payment_method,
         CASE WHEN location IN (SELECT token FROM tokens) THEN NULL ELSE location END AS location,
         CASE WHEN transaction_date IN (SELECT token FROM tokens) THEN NULL ELSE transaction_date END AS transaction_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC, line_no DESC) AS rn
    FROM valid_lines
  ) WHERE rn = 1
),
ingested AS (
  SELECT l.transaction_id, l.item, l.quantity, l.price_per_unit, l.total_spent, l.payment_method, l.location, l.transaction_date
  FROM landed_sales l
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.transaction_id = l.transaction_id)
  UNION ALL
  SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date
  FROM winners
)
