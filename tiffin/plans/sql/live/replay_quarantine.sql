-- Every message is read twice, as it came and with the fixes. The first reading that passes counts.
WITH keyed AS (
    SELECT *, if(is_fixed AND NOT list_contains(json_keys(body), field),
                 list_min([k FOR k IN json_keys(body)
                           IF lower(k) = lower(field) AND strlen(k) = length(k)]),
                 field) AS json_key
    FROM payloads LEFT JOIN catalog_fields USING (topic), (VALUES (false), (true)) t(is_fixed)
), cells AS (
    SELECT *, json_type(body, '$.' || json_key) AS cell_type, body ->> ('$.' || json_key) AS cell,
           cell_type IN ('BIGINT', 'UBIGINT') AS is_integer,
           CASE WHEN kind <> 'timestamp' THEN NULL
                WHEN is_integer OR is_fixed AND regexp_full_match(cell, '[0-9]{10}')
                    THEN to_timestamp(cell::BIGINT)
                WHEN cell LIKE '____-__-__T%' THEN TRY_CAST(cell AS TIMESTAMPTZ) END AS instant,
           CASE kind
               WHEN 'string' THEN cell IS NOT NULL
               WHEN 'timestamp' THEN instant IS NOT NULL
               WHEN 'boolean' THEN cell_type = 'BOOLEAN'
               WHEN 'struct' THEN cell_type = 'OBJECT'
               WHEN 'integer' THEN is_integer AND TRY_CAST(cell AS INTEGER) IS NOT NULL
               WHEN 'long' THEN is_integer AND TRY_CAST(cell AS BIGINT) IS NOT NULL
               ELSE is_integer OR cell_type = 'DOUBLE' END AS is_filled
    FROM keyed
), readings AS (
    SELECT topic, partition_no, offset_no, is_fixed,
           max(instant) FILTER (field = 'timestamp') AS event_time,
           max(cell) FILTER (field = 'orderId') AS order_id,
           count(*) FILTER (is_filled) AS filled,
           CASE WHEN count(field) = 0 THEN 'unknown_topic'
                WHEN count(value) = 0 THEN 'null_payload'
                WHEN count(body) = 0 THEN 'malformed'
                WHEN suffix(topic, '_created_events') AND count(cell) FILTER (field = 'id') = 0
                    OR topic = 'order_placed_events' AND order_id IS NULL THEN 'missing_id'
                WHEN event_time IS NULL THEN 'missing_time' END AS reason
    FROM cells
    GROUP BY topic, partition_no, offset_no, is_fixed
)
SELECT topic, partition_no, offset_no,
       CASE WHEN reason IS NOT NULL THEN 'quarantined' WHEN is_fixed THEN 'replayed'
            ELSE 'accepted' END AS outcome,
       reason, if(reason IS NULL, event_time, NULL) AS timestamp,
       if(reason IS NULL, order_id, NULL) AS orderId,
       if(reason IS NULL, filled, NULL)::INTEGER AS filled_fields
FROM readings
WHERE is_fixed OR reason IS NULL
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, offset_no ORDER BY is_fixed) = 1
