SELECT l.*
FROM input_logs l
LEFT JOIN positions p
    ON p.topic = l.topic AND p.shard = l.shard
   AND p.job_name = if(p.topic = 'login-events-v1', 'user-login-events', 'display-order-events')
WHERE next_seq IS NULL OR seq >= next_seq
