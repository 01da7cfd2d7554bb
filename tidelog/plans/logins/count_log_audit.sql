SELECT shard, seq, record_key AS user_id,
       lag(login_count) OVER (PARTITION BY record_key ORDER BY seq, shard) AS previous_count,
       login_count,
       CASE WHEN login_count = previous_count THEN 'repeat'
            WHEN login_count > previous_count THEN 'skip'
            WHEN login_count = 1 THEN 'reset'
            ELSE 'rewind' END AS finding
FROM count_records
WHERE record_key IS NOT NULL AND login_count IS NOT NULL
QUALIFY login_count <> previous_count::HUGEINT + 1
