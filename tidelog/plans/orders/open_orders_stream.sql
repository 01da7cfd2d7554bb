SELECT customer_id, count(*) AS open_orders
FROM last_order_changes
WHERE event_type = 'UPDATED' AND customer_id IS NOT NULL
GROUP BY customer_id
