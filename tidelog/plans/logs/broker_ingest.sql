SELECT topic, shard, seq, ts, record_key, payload FROM fetched WHERE known AND readable
