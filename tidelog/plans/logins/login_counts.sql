SELECT shard, seq, ts, user_id, login_count, payload FROM logins
