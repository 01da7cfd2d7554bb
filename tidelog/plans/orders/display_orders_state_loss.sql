SELECT shard, seq, ts, order_id, customer_name, customer_id
FROM matched_orders
WHERE utc_day >= DATE '2025-02-15' AND make_timestamp(epoch_us(effect_ts)) < DATE '2025-02-15'
