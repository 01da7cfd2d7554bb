SELECT 'display-order-events-v1' AS topic, shard, seq, ts, order_id AS record_key, payload
FROM matched_orders
UNION ALL
SELECT 'login-count-events-v1', shard, seq, ts, user_id, payload
FROM logins
