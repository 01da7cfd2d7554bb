WITH RECURSIVE
links AS (
    SELECT record_key AS a, customer_id AS b FROM customer_records WHERE record_key <> customer_id
    UNION
    SELECT customer_id, record_key FROM customer_records WHERE record_key <> customer_id
),
reach AS (
    SELECT a AS customer_id, a AS other FROM links
    UNION
    SELECT customer_id, b FROM reach JOIN links ON other = a
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
