SELECT topic, make_timestamp(epoch_us(ts))::DATE AS log_day, shard, seq, ts, record_key, payload
FROM input_logs
