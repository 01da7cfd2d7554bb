SELECT o.shard, o.seq, o.ts, o.order_id, c.customer_name, c.effect_ts AS recovered_at
FROM looked_up o JOIN changes c USING (customer_id)
WHERE o.live IS NOT TRUE AND o.order_id IS NOT NULL AND c.live
  AND epoch_us(c.effect_ts) - epoch_us(o.ts) BETWEEN 1 AND 3_600_000_000
QUALIFY row_number() OVER (PARTITION BY o.shard, o.seq ORDER BY c.seq, c.shard) = 1
