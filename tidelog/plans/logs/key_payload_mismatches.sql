SELECT topic, shard, seq, record_key,
       CASE topic WHEN 'customer-events-v1' THEN customer_id
                  WHEN 'order-events-v1' THEN order_id
                  ELSE user_id END AS payload_id,
       CASE WHEN record_key IS NULL THEN 'no_key'
            WHEN payload_id IS NULL THEN 'no_id'
            ELSE 'different' END AS finding
FROM decoded
WHERE source = 'input' AND status = 'ok' AND (record_key = payload_id) IS NOT TRUE
