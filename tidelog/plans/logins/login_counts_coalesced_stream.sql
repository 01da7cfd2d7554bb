SELECT shard, seq, ts, user_id, login_count, payload
FROM (SELECT *, max(ts) OVER (PARTITION BY user_id ORDER BY seq, shard) AS clock FROM logins)
QUALIFY login_count
    = max(login_count) OVER (PARTITION BY user_id, floor(epoch_us(clock) / 2_592_000e6))
