SELECT shard, seq, ts, order_id, customer_name, customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY ts, seq, shard) AS order_count
FROM matched_orders
