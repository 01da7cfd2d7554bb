SELECT shard, seq, ts, order_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'no_customer_id'
            WHEN customer_id NOT IN (SELECT customer_id FROM changes) THEN 'unknown'
            WHEN live IS NULL THEN 'too_early'
            WHEN NOT live THEN 'deleted'
            ELSE 'no_order_id' END AS reason
FROM looked_up
WHERE live IS NOT TRUE OR order_id IS NULL
