SELECT norm_key, CAST(count(*) AS BIGINT) AS spellings, list_sort(list(transaction_id)) AS keys
FROM (
  SELECT DISTINCT transaction_id,
    lower(regexp_replace(transaction_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS norm_key
  FROM landed_sales
) GROUP BY norm_key HAVING count(*) >= 2
