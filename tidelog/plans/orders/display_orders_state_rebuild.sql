SELECT shard, seq, ts, order_id, customer_name
FROM matched_orders
LEFT JOIN (
    FROM positions WHERE job_name = 'display-order-events' AND topic = 'order-events-v1'
) USING (shard)
WHERE next_seq IS NULL OR seq >= next_seq
