SELECT topic, outcome, count(*) AS records
FROM (
    SELECT topic, status AS outcome FROM decoded WHERE source = 'fetch'
    UNION ALL
    SELECT topic, if(known, 'corrupt', 'unknown_topic') FROM fetched WHERE NOT (known AND readable)
)
GROUP BY topic, outcome
