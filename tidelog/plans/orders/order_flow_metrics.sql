SELECT 'customers_read' AS stage, count(*) AS records FROM customer_records
UNION ALL SELECT 'customers_corrupt', count(*) FROM customer_records WHERE status = 'corrupt'
UNION ALL SELECT 'customer_changes', count(*) FROM changes
UNION ALL SELECT 'orders_read', count(*) FROM order_records
UNION ALL SELECT 'orders_corrupt', count(*) FROM order_records WHERE status = 'corrupt'
UNION ALL SELECT 'orders_null', count(*) FROM order_records WHERE status = 'null'
UNION ALL SELECT 'orders_raised', count(*) FROM submissions
UNION ALL SELECT 'orders_keyed', count(customer_id) FROM submissions
UNION ALL SELECT 'orders_matched', count(*) FROM looked_up WHERE live
UNION ALL SELECT 'orders_published', count(*) FROM matched_orders
