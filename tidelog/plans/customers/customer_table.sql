SELECT customer_id, customer_name, shard, seq, ts FROM last_changes WHERE live
