SELECT customer_id AS record_key, payload, shard, seq, ts FROM last_changes
