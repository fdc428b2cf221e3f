WITH deliveries AS (
    SELECT topic, row_number() OVER same_bytes AS copy_no,
           (epoch_us(broker_time) - epoch_us(min(broker_time) OVER same_bytes)) / 1e6 AS delay
    FROM topic_messages
    WHERE value IS NOT NULL
    WINDOW same_bytes AS (PARTITION BY topic, value ORDER BY broker_time)
)
SELECT topic, count(*) FILTER (copy_no = 1) AS payload_count,
       count(*) FILTER (copy_no > 1) AS redelivery_count, max(copy_no) AS most_copies,
       max(delay) FILTER (copy_no > 1) AS longest_delay
FROM deliveries
GROUP BY topic
