SELECT shard, seq, record_key, status, order_id, event_type, customer_id FROM order_records
