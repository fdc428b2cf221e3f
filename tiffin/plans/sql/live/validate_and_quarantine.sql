WITH lacking AS (
    SELECT topic, partition_no, offset_no, list(field) AS fields
    FROM payload_fields
    WHERE NOT decodes
    GROUP BY ALL
), judged AS (
    SELECT topic, partition_no, offset_no,
           CASE
               WHEN topic NOT IN (SELECT topic FROM catalog_fields) THEN 'unknown_topic'
               WHEN value IS NULL THEN 'null_payload'
               WHEN body IS NULL THEN 'malformed'
               WHEN ends_with(topic, '_created_events') AND 'id' IN fields THEN 'missing_id'
               WHEN topic = 'order_placed_events' AND 'orderId' IN fields THEN 'missing_id'
               WHEN 'timestamp' IN fields THEN 'missing_time'
           END AS reason,
           octet_length(value)::INTEGER AS payload_bytes
    FROM payloads LEFT JOIN lacking USING (topic, partition_no, offset_no)
)
SELECT * FROM judged WHERE reason IS NOT NULL
