SELECT * FROM trans ORDER BY trans_id, ingested_at LIMIT 3
