SELECT shard, seq, ts, user_id, login_count + coalesce(opening_count, 0) AS login_count
FROM logins LEFT JOIN opening_counts USING (user_id)
