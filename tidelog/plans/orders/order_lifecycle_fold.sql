SELECT order_key,
       arg_max(new_phase, place) AS phase,
       count(*) FILTER (new_phase = 'raised' AND old_phase <> 'raised') AS submissions,
       count(*) AS records
FROM order_phases
GROUP BY order_key
