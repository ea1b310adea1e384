-- with: feed
SELECT p.batch_id, p.line_no, p.transaction_id, s.status AS reason
FROM pos_batches p JOIN status s ON p.batch_id = s.batch_id
WHERE s.status IN ('missing_columns', 'invalid_key')
