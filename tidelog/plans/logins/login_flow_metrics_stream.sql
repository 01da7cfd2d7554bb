SELECT 'read' AS stage, count(*) AS records FROM login_records
UNION ALL SELECT 'corrupt', count(*) FROM login_records WHERE status = 'corrupt'
UNION ALL SELECT 'null_payload', count(*) FROM login_records WHERE status = 'null'
UNION ALL SELECT 'null_key', count(*) FROM login_records WHERE status = 'ok' AND record_key IS NULL
UNION ALL SELECT 'published', count(*) FROM logins
