SELECT customer_id,
       if(c.live, c.customer_name, s.customer_name) AS customer_name,
       CASE WHEN c.live IS NULL THEN 'kept'
            WHEN s.customer_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM customer_snapshot s FULL JOIN last_changes c USING (customer_id)
WHERE c.live IS NOT FALSE
