-- with: feed
SELECT * FROM ingested
