SELECT shard, seq, ts, order_id, customer_name, if(utc_day < DATE '2025-02-15', 1, 2) AS run_no
FROM matched_orders
