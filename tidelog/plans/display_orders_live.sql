WITH
loaded AS (
    SELECT topic, shard, seq,
           floor(epoch_us(max(ts) OVER (PARTITION BY topic, shard ORDER BY seq)) / 1_209_600e6) AS load
    FROM input_logs
),
batched AS (
    SELECT topic, shard, seq,
           (dense_rank() OVER (PARTITION BY topic ORDER BY load) - 1)
               // if(topic = 'customer-events-v1', 3, 2) AS batch
    FROM loaded
),
processed_changes AS (
    FROM changes JOIN batched USING (shard, seq)
    WHERE topic = 'customer-events-v1'
    QUALIFY row_number() OVER (PARTITION BY customer_id, batch ORDER BY seq DESC, shard DESC) = 1
),
processed_orders AS (
    FROM raised_orders JOIN batched USING (shard, seq) WHERE topic = 'order-events-v1'
)
SELECT o.shard, o.seq, o.ts, order_id, customer_name,
       json_object('orderId', order_id, 'customerName', customer_name)::VARCHAR AS payload
FROM processed_orders o
ASOF JOIN processed_changes c ON o.customer_id = c.customer_id AND o.batch >= c.batch
WHERE live
