SELECT * FROM load_log ORDER BY loaded_at DESC, id LIMIT 20
