SELECT user_id,
       count(*) FILTER (utc_day < DATE '2025-02-15') AS carried_count,
       count(*) AS login_count,
       max(ts) FILTER (utc_day >= DATE '2025-02-15') AS last_ts
FROM logins
GROUP BY user_id
