SELECT topic, field_name,
       CASE types[list_position(names, field_name)]
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       list_contains(declared.fields, field_name) AS declared,
       count(*) AS records,
       min(ts) AS first_ts
FROM (SELECT *, unnest(list_distinct(names)) AS field_name FROM fields WHERE source = 'input')
JOIN declared USING (topic)
GROUP BY ALL
