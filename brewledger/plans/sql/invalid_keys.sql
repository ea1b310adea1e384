-- with: feed
SELECT batch_id, line_no, transaction_id FROM pos_batches
WHERE transaction_id IS NULL OR regexp_full_match(transaction_id, '[\s\p{Z}]*')
   OR transaction_id IN (SELECT token FROM tokens)
