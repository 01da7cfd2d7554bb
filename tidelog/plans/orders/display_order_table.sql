SELECT order_id, customer_name, ts, count(*) OVER (PARTITION BY order_id) AS times_published
FROM matched_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC, shard DESC) = 1
