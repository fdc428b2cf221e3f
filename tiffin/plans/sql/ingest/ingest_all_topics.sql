WITH events AS (
    SELECT topic, max(instant) FILTER (field = 'timestamp') AS time,
           count(*) FILTER (decodes) AS filled
    FROM payload_fields
    GROUP BY topic, partition_no, offset_no
)
SELECT topic, year(time)::INTEGER AS year, month(time)::INTEGER AS month,
       day(time)::INTEGER AS day, hour(time)::INTEGER AS hour,
       count(*) AS row_count, sum(filled)::BIGINT AS filled_fields
FROM events
GROUP BY ALL
