SELECT shard, seq, ts, user_id,
       max(ts) OVER earlier AS last_seen,
       epoch_us(ts) - epoch_us(max(ts) OVER earlier) AS gap_us
FROM logins
WINDOW earlier AS (
    PARTITION BY user_id ORDER BY seq, shard ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
