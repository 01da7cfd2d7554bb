SELECT shard, seq, ts, order_id, customer_name, 'log' AS name_source FROM matched_orders
UNION ALL
SELECT shard, seq, ts, order_id, s.customer_name, 'snapshot'
FROM looked_up JOIN customer_snapshot s USING (customer_id)
WHERE live IS NULL AND order_id IS NOT NULL
