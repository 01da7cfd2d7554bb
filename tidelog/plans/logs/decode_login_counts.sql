SELECT shard, seq, record_key, status, user_id, login_count FROM count_records
