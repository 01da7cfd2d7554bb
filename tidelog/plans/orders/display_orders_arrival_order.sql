WITH
arrived_orders AS (
    SELECT *, max(ts) OVER (PARTITION BY shard ORDER BY seq) AS arrived_at FROM order_records
),
arrived_changes AS (
    FROM (
        SELECT *, max(ts) OVER (PARTITION BY shard ORDER BY seq) AS arrived_at FROM customer_records
    )
    WHERE record_key IS NOT NULL AND status <> 'corrupt'
    QUALIFY row_number() OVER (
        PARTITION BY record_key, arrived_at ORDER BY seq DESC, shard DESC
    ) = 1
)
SELECT o.shard, o.seq, o.ts, o.order_id, c.customer_name, o.arrived_at
FROM arrived_orders o
ASOF JOIN arrived_changes c ON o.customer_id = c.record_key AND o.arrived_at >= c.arrived_at
WHERE o.event_type = 'RAISED' AND o.order_id IS NOT NULL AND c.status = 'ok'
