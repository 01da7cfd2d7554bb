SELECT shard, seq, ts, order_key, old_phase, new_phase
FROM order_phases
WHERE old_phase <> new_phase
