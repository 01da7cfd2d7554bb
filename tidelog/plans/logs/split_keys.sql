SELECT topic, record_key,
       count(*) AS shards,
       first(shard ORDER BY records DESC, shard) AS home_shard,
       (sum(records) - max(records))::BIGINT AS stray_records
FROM (SELECT topic, record_key, shard, count(*) AS records FROM input_logs GROUP BY ALL)
WHERE record_key IS NOT NULL
GROUP BY topic, record_key
HAVING count(*) > 1
