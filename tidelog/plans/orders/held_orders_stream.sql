SELECT shard, seq, ts, order_id, customer_name, effect_ts AS released_at,
       row_number() OVER (PARTITION BY change ORDER BY ts, seq, shard) AS release_no
FROM (
    SELECT o.shard, o.seq, o.ts, o.order_id, c.customer_name, c.effect_ts, (c.shard, c.seq) AS change
    FROM looked_up o JOIN changes c USING (customer_id)
    WHERE o.live IS NOT TRUE AND o.order_id IS NOT NULL AND c.live AND c.effect_ts > o.ts
    QUALIFY row_number() OVER (PARTITION BY o.shard, o.seq ORDER BY c.seq, c.shard) = 1
)
UNION ALL
SELECT shard, seq, ts, order_id, customer_name, NULL, NULL FROM matched_orders
