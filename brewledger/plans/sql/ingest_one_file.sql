-- with: feed
SELECT batch_id, input_rows, status FROM status WHERE batch_id = (SELECT min(batch_id) FROM feed_files)
