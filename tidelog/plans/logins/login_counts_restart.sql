SELECT shard, seq, ts, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY run_no, seq, shard) AS login_count, run_no
FROM (
    SELECT *, if(seq < next_seq, 1, 2) AS run_no
    FROM logins
    LEFT JOIN (
        FROM positions WHERE job_name = 'user-login-events' AND topic = 'login-events-v1'
    ) USING (shard)
)
