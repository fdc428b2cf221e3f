SELECT topic,
       CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN to_timestamp((body ->> '$.timestamp')::BIGINT)
            WHEN (body ->> '$.timestamp') LIKE '____-__-__T%'
            THEN TRY_CAST(body ->> '$.timestamp' AS TIMESTAMPTZ) END AS timestamp,
       if(topic = 'heartbeat', body ->> '$.node', NULL) AS node,
       if(topic = 'heartbeat', NULL, body ->> '$.orderId') AS orderId,
       if(topic <> 'heartbeat' AND json_type(body, '$.itemIds') = 'ARRAY',
          json_array_length(body, '$.itemIds')::INTEGER, NULL) AS item_count,
       if(topic = 'heartbeat', NULL, body ->> '$.trace.orderId') AS trace_orderId,
       year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month,
       day(timestamp)::INTEGER AS day, hour(timestamp)::INTEGER AS hour
FROM payloads
WHERE topic IN ('heartbeat', 'order_placed_events')
