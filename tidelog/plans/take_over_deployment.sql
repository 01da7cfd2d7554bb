WITH
named_orders AS (
    SELECT shard, seq, ts, order_id, customer_name FROM matched_orders
    UNION ALL
    SELECT shard, seq, ts, order_id, s.customer_name
    FROM looked_up JOIN customer_snapshot s USING (customer_id)
    WHERE live IS NULL AND order_id IS NOT NULL
),
counted_logins AS (
    SELECT shard, seq, ts, user_id, coalesce(seq >= next_seq, true) AS pending,
           coalesce(opening_count, 0)
               + row_number() OVER (PARTITION BY user_id ORDER BY pending, seq, shard) AS total
    FROM logins
    LEFT JOIN opening_counts USING (user_id)
    LEFT JOIN (
        FROM positions WHERE job_name = 'user-login-events' AND topic = 'login-events-v1'
    ) USING (shard)
)
SELECT 'display-order-events-v1' AS topic, shard, seq, ts, order_id AS record_key,
       json_object('orderId', order_id, 'customerName', customer_name)::VARCHAR AS payload
FROM named_orders
LEFT JOIN (
    FROM positions WHERE job_name = 'display-order-events' AND topic = 'order-events-v1'
) USING (shard)
WHERE coalesce(seq >= next_seq, true)
UNION ALL
SELECT 'login-count-events-v1', shard, seq, ts, user_id,
       json_object('userId', user_id, 'count', total)::VARCHAR
FROM counted_logins
WHERE pending
