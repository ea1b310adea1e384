-- with: feed
SELECT batch_id, cols AS columns FROM titles
