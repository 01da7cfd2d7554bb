SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
       count(*) AS logins,
       count(DISTINCT user_id) AS users
FROM logins
GROUP BY hour_start
