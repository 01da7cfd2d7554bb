SELECT shard, seq, ts, order_id, customer_name, payload FROM matched_orders
