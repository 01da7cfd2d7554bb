SELECT topic, shard, stop_seq,
       count(*) FILTER (stop_seq IS NULL OR seq < stop_seq) AS accepted,
       count(*) FILTER (seq >= stop_seq) AS blocked
FROM (
    SELECT *, min(seq) FILTER (status = 'corrupt') OVER (PARTITION BY topic, shard) AS stop_seq
    FROM decoded
    WHERE source = 'input'
)
GROUP BY topic, shard, stop_seq
