SELECT o.record_key AS order_key, o.event_type, o.customer_id,
       c.live IS TRUE AS customer_found, c.customer_name
FROM last_order_changes o LEFT JOIN last_changes c ON o.customer_id = c.customer_id
WHERE o.status = 'ok'
