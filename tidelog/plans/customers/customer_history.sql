SELECT customer_id, customer_name, effect_ts AS valid_from,
       lead(effect_ts) OVER (PARTITION BY customer_id ORDER BY effect_ts) AS valid_to
FROM (
    FROM effective_changes
    WINDOW history AS (PARTITION BY customer_id ORDER BY effect_ts)
    QUALIFY lag(live) OVER history IS DISTINCT FROM live
         OR lag(customer_name) OVER history IS DISTINCT FROM customer_name
)
QUALIFY live
