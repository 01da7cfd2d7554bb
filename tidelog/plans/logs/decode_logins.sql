SELECT shard, seq, record_key, status, user_id FROM login_records
