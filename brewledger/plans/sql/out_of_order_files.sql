SELECT batch_id, file_name, received_at, overtaken_at,
  CAST(epoch_us(received_at) - epoch_us(overtaken_at) AS DOUBLE) / 3600000000.0 AS hours_late
FROM (
  SELECT batch_id, file_name, received_at,
    min(received_at) OVER (ORDER BY batch_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken_at
  FROM feed_files
) WHERE received_at > overtaken_at
