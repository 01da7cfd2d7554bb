SELECT o.shard, o.seq, o.ts, o.order_id,
       o.live IS TRUE AS matched, o.customer_name,
       c.live IS TRUE AS matched_later, c.customer_name AS later_name
FROM looked_up o
ASOF LEFT JOIN effective_changes c
    ON o.customer_id = c.customer_id AND epoch_us(o.ts) + 5_000_000 >= epoch_us(c.effect_ts)
WHERE o.order_id IS NOT NULL
  AND ((o.live IS TRUE) <> (c.live IS TRUE) OR o.customer_name IS DISTINCT FROM c.customer_name)
