SELECT shard, seq, record_key, status, customer_id, customer_name FROM customer_records
