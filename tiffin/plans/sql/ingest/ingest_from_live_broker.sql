SELECT topic, count(*) AS row_count, max(instant) AS last_event
FROM payload_fields
WHERE field = 'timestamp'
GROUP BY topic
