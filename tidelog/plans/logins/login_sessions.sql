SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS logins
FROM (
    SELECT *,
           count(*) FILTER (pause > 1_800_000_000) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM (
        SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts) AS pause
        FROM logins
    )
)
GROUP BY user_id, visit
