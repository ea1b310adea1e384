-- with: feed
, run_keys AS (
  SELECT DISTINCT date_trunc('month', s.received_at) AS run_month, v.transaction_id
  FROM valid_lines v JOIN status s ON v.batch_id = s.batch_id
),
first_runs AS (
  SELECT run_month, run_month = min(run_month) OVER (PARTITION BY transaction_id) AS is_new FROM run_keys
),
runs AS (
  SELECT date_trunc('month', received_at) AS run_month, count(*) AS files, count(*) FILTER (WHERE status = 'loaded') AS loaded_files
  FROM status GROUP BY 1
),
keys AS (
  SELECT run_month, count(*) FILTER (WHERE is_new) AS new_keys, count(*) FILTER (WHERE NOT is_new) AS updated_keys
  FROM first_runs GROUP BY 1
)
SELECT CAST(r.run_month AS DATE) AS run_month, files, loaded_files, coalesce(new_keys, 0) AS new_keys,
       coalesce(updated_keys, 0) AS updated_keys,
       CAST(sum(coalesce(new_keys, 0)) OVER (ORDER BY r.run_month) AS BIGINT) AS landed_rows
FROM runs r LEFT JOIN keys k ON r.run_month = k.run_month
