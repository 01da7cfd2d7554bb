SELECT user_id, time_bucket(INTERVAL 1 HOUR, clock) AS flush_hour,
       arg_max(shard, login_count) AS shard, arg_max(seq, login_count) AS seq,
       max(login_count) AS login_count, count(*) AS merged
FROM (SELECT *, max(ts) OVER (PARTITION BY user_id ORDER BY seq, shard) AS clock FROM logins)
GROUP BY user_id, flush_hour
