WITH top_keys AS (
    SELECT topic, shard, record_key AS top_key, count(*) AS key_records
    FROM input_logs
    WHERE record_key IS NOT NULL
    GROUP BY topic, shard, record_key
    QUALIFY row_number() OVER (PARTITION BY topic, shard ORDER BY count(*) DESC, record_key) = 1
)
SELECT topic, shard,
       count(*) AS records,
       count(*) - count(record_key) AS null_keys,
       count(DISTINCT record_key) AS distinct_keys,
       count(*) FILTER (lateness_us > 0) AS late_records,
       top_key,
       coalesce(key_records, 0) AS top_key_records
FROM lateness LEFT JOIN top_keys USING (topic, shard)
GROUP BY topic, shard, top_key, key_records
