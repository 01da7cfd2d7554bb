SELECT user_id,
       coalesce(o.opening_count, 0) AS opening_count,
       coalesce(n.logins, 0) AS new_logins,
       coalesce(o.opening_count, 0) + coalesce(n.logins, 0) AS login_count
FROM (FROM opening_counts WHERE opening_count <> 0) o
FULL JOIN (SELECT user_id, count(*) AS logins FROM logins GROUP BY user_id) n USING (user_id)
