WITH sent AS (
    SELECT topic, broker_time, unnest(json_keys(body)) AS field
    FROM payloads SEMI JOIN catalog_fields USING (topic)
), undeclared AS (
    SELECT topic, field AS json_key, count(*) AS message_count, min(broker_time) AS first_seen,
           max(broker_time) AS last_seen
    FROM sent ANTI JOIN catalog_fields USING (topic, field)
    GROUP BY ALL
)
SELECT u.*, c.field AS declared_as
FROM undeclared u
LEFT JOIN catalog_fields c
    ON c.topic = u.topic AND lower(c.field) = lower(json_key) AND strlen(c.field) = strlen(json_key)
