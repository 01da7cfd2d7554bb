-- Terms shared by the statements of expected results. DuckDB skips those that go unused.
WITH
declared(topic, fields) AS (
    VALUES ('customer-events-v1', ['customerId', 'customerName']),
           ('order-events-v1', ['orderId', 'eventType', 'customerId']),
           ('login-events-v1', ['userId']),
           ('login-count-events-v1', ['userId', 'count'])
),
input_logs AS NOT MATERIALIZED (
    SELECT 'customer-events-v1' AS topic, shard, seq, ts, record_key, payload FROM customer_log
    UNION ALL SELECT 'order-events-v1', shard, seq, ts, record_key, payload FROM order_log
    UNION ALL SELECT 'login-events-v1', shard, seq, ts, record_key, payload FROM login_log
),
-- A key is cut into whole or truncated UTF-8 sequences, and each that does not decode is replaced.
fetched AS NOT MATERIALIZED (
    SELECT DISTINCT ON (topic, shard, seq)
           topic, shard, seq, ts,
           array_to_string([
               coalesce(try(decode(unhex(piece))), chr(65533))
               FOR piece IN regexp_extract_all(
                   hex(key_bytes),
                   '(?:C[2-9A-F]|D.)[89AB].'
                   || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
                   || '|(?:F0[9AB].|F48.|F[123][89AB].)(?:[89AB].){0,2}|..')
           ], '') AS record_key,
           try(decode(payload_bytes)) AS payload,
           payload_bytes IS NULL OR try(decode(payload_bytes)) IS NOT NULL AS readable,
           topic IN ('customer-events-v1', 'order-events-v1', 'login-events-v1') AS known
    FROM broker_fetch
),
raw_records AS NOT MATERIALIZED (
    SELECT 'input' AS source, * FROM input_logs
    UNION ALL
    SELECT 'archive', 'login-count-events-v1', shard, seq, ts, record_key, payload
    FROM login_count_archive
    UNION ALL
    SELECT 'fetch', * EXCLUDE (readable, known) FROM fetched WHERE readable AND known
),
-- DuckDB accepts trailing commas, NaN and infinity, so these are looked for outside of strings.
objects AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_matches(payload, '^[ \t\r\n]*\{') AND json_valid(payload)
                 AND NOT regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                        '(?i),\s*[}\]]|nan|inf')
                THEN payload END AS object
    FROM raw_records
),
-- Fields are listed last to first, so that the first match is the one that counts.
fields AS NOT MATERIALIZED (
    SELECT *,
           list_reverse(json_keys(object)) AS names,
           list_reverse(json_type(object, '$.*')) AS types,
           list_reverse(json_extract_string(object, '$.*')) AS texts
    FROM objects
),
judged AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN payload IS NULL OR trim(payload, E' \t\r\n') = 'null' THEN 'null'
                WHEN object IS NULL THEN 'corrupt'
                WHEN list_bool_or([
                    CASE name
                        WHEN 'eventType'
                        THEN texts[list_position(names, name)] NOT IN ('UPDATED', 'RAISED')
                        WHEN 'count'
                        THEN types[list_position(names, name)] <> 'NULL' AND (
                            types[list_position(names, name)] NOT LIKE '%BIGINT'
                            OR try_cast(texts[list_position(names, name)] AS BIGINT) IS NULL)
                        ELSE types[list_position(names, name)] IN ('OBJECT', 'ARRAY')
                    END
                    FOR name IN declared.fields
                ]) THEN 'corrupt'
                ELSE 'ok' END AS status
    FROM fields JOIN declared USING (topic)
),
decoded AS NOT MATERIALIZED (
    SELECT source, topic, shard, seq, ts, record_key, payload, status,
           make_timestamp(epoch_us(ts))::DATE AS utc_day,
           sound[list_position(names, 'customerId')] AS customer_id,
           sound[list_position(names, 'customerName')] AS customer_name,
           sound[list_position(names, 'orderId')] AS order_id,
           sound[list_position(names, 'eventType')] AS event_type,
           sound[list_position(names, 'userId')] AS user_id,
           try_cast(sound[list_position(names, 'count')] AS BIGINT) AS login_count
    FROM (SELECT *, CASE WHEN status = 'ok' THEN texts END AS sound FROM judged)
),
customer_records AS (FROM decoded WHERE source = 'input' AND topic = 'customer-events-v1'),
order_records AS (FROM decoded WHERE source = 'input' AND topic = 'order-events-v1'),
login_records AS (FROM decoded WHERE source = 'input' AND topic = 'login-events-v1'),
count_records AS (FROM decoded WHERE source = 'archive'),
changes AS (
    SELECT record_key AS customer_id, customer_name, status = 'ok' AS live, shard, seq, ts, payload,
           max(ts) OVER (PARTITION BY record_key ORDER BY seq, shard) AS effect_ts
    FROM customer_records
    WHERE record_key IS NOT NULL AND status <> 'corrupt'
),
last_changes AS (
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC, shard DESC) = 1
),
effective_changes AS (
    FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, effect_ts ORDER BY seq DESC, shard DESC
    ) = 1
),
submissions AS (
    SELECT shard, seq, ts, utc_day, order_id, customer_id
    FROM order_records
    WHERE event_type = 'RAISED'
),
raised_orders AS (FROM submissions WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
looked_up AS (
    SELECT o.*, c.live, c.customer_name, c.effect_ts
    FROM submissions o
    ASOF LEFT JOIN effective_changes c ON o.customer_id = c.customer_id AND o.ts >= c.effect_ts
),
matched_orders AS (
    SELECT *, json_object('orderId', order_id, 'customerName', customer_name)::VARCHAR AS payload
    FROM looked_up
    WHERE live AND order_id IS NOT NULL
),
order_changes AS (FROM order_records WHERE record_key IS NOT NULL AND status <> 'corrupt'),
last_order_changes AS (
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY seq DESC, shard DESC) = 1
),
-- An order's phase follows from which came last: a delete, a submission or an edit.
order_phases AS (
    SELECT *, lag(new_phase, 1, 'none') OVER (PARTITION BY order_key ORDER BY place) AS old_phase
    FROM (
        SELECT shard, seq, ts, record_key AS order_key, place,
               coalesce(max(place) FILTER (status = 'null') OVER so_far, 0) AS deleted_at,
               coalesce(max(place) FILTER (event_type = 'RAISED') OVER so_far, 0) AS raised_at,
               coalesce(max(place) FILTER (event_type = 'UPDATED') OVER so_far, 0) AS edited_at,
               CASE WHEN raised_at > deleted_at THEN if(edited_at > raised_at, 'amended', 'raised')
                    ELSE if(edited_at > deleted_at, 'draft', 'none') END AS new_phase
        FROM (
            SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY seq, shard) AS place
            FROM order_changes
        )
        WINDOW so_far AS (PARTITION BY record_key ORDER BY place)
    )
),
logins AS (
    SELECT *, json_object('userId', user_id, 'count', login_count)::VARCHAR AS payload
    FROM (
        SELECT shard, seq, ts, utc_day, record_key AS user_id,
               row_number() OVER (PARTITION BY record_key ORDER BY seq, shard) AS login_count
        FROM login_records
        WHERE record_key IS NOT NULL AND status = 'ok'
    )
),
opening_counts AS (
    SELECT record_key AS user_id, coalesce(login_count, 0) AS opening_count
    FROM count_records
    WHERE record_key IS NOT NULL AND status <> 'corrupt'
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY seq DESC, shard DESC) = 1
),
positions AS (
    FROM read_positions
    QUALIFY row_number() OVER (
        PARTITION BY job_name, topic, shard ORDER BY committed_at DESC, next_seq DESC NULLS LAST
    ) = 1
),
lateness AS (
    SELECT *,
           epoch_us(max(ts) OVER (PARTITION BY topic, shard ORDER BY seq)) - epoch_us(ts)
               AS lateness_us
    FROM input_logs
)
