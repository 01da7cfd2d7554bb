SELECT shard, seq, ts, customer_id,
       CASE WHEN NOT live THEN if(lag(live) OVER history, 'delete', 'none')
            WHEN lag(live) OVER history IS NOT TRUE THEN 'insert'
            WHEN lag(customer_name) OVER history IS DISTINCT FROM customer_name THEN 'update'
            ELSE 'none' END AS change_type,
       lag(customer_name) OVER history AS old_name,
       customer_name AS new_name
FROM changes
WINDOW history AS (PARTITION BY customer_id ORDER BY seq, shard)
