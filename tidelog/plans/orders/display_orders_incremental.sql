WITH
new_records AS (FROM decoded WHERE source = 'fetch'),
new_changes AS (
    FROM (
        SELECT *, max(ts) OVER (PARTITION BY record_key ORDER BY seq, shard) AS effect_ts
        FROM new_records
        WHERE topic = 'customer-events-v1' AND record_key IS NOT NULL AND status <> 'corrupt'
    )
    QUALIFY row_number() OVER (PARTITION BY record_key, effect_ts ORDER BY seq DESC, shard DESC) = 1
)
SELECT o.shard, o.seq, o.ts, o.order_id,
       if(c.status IS NULL, stored.customer_name, c.customer_name) AS customer_name
FROM new_records o
ASOF LEFT JOIN new_changes c ON o.customer_id = c.record_key AND o.ts >= c.effect_ts
LEFT JOIN last_changes stored ON o.customer_id = stored.customer_id
WHERE o.topic = 'order-events-v1' AND o.event_type = 'RAISED' AND o.order_id IS NOT NULL
  AND coalesce(c.status = 'ok', stored.live)
