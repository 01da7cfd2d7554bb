SELECT job_name, topic, shard, next_seq,
       count(*) FILTER (next_seq IS NULL OR seq >= next_seq) AS pending,
       min(ts) FILTER (next_seq IS NULL OR seq >= next_seq) AS oldest_ts
FROM (SELECT DISTINCT job_name, topic FROM positions)
JOIN input_logs USING (topic)
LEFT JOIN positions USING (job_name, topic, shard)
GROUP BY job_name, topic, shard, next_seq
