WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(effect_ts)))::DATE AS month FROM changes
)
SELECT month_start, customer_id, customer_name
FROM (SELECT DISTINCT month AS month_start FROM dated) JOIN dated ON month <= month_start
QUALIFY row_number() OVER (PARTITION BY month_start, customer_id ORDER BY seq DESC, shard DESC) = 1
    AND live
