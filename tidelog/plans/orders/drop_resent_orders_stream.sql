SELECT shard, seq, ts, record_key, payload
FROM order_log
QUALIFY row_number() OVER (PARTITION BY record_key, payload, ts ORDER BY seq, shard) = 1
