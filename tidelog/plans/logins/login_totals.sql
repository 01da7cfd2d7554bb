SELECT user_id, count(*) AS login_count FROM logins GROUP BY user_id
