SELECT o.shard, o.seq, o.order_id, customer_id,
       o.customer_name AS shown_name, c.customer_name AS current_name,
       if(c.live, 'renamed', 'deleted') AS cause
FROM matched_orders o JOIN last_changes c USING (customer_id)
WHERE NOT c.live OR c.customer_name IS DISTINCT FROM o.customer_name
