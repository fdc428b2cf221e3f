WITH top_keys AS (
    SELECT DISTINCT ON (topic, partition_no) topic, partition_no, message_key AS top_key,
           count(*) AS top_key_count
    FROM topic_messages
    WHERE message_key IS NOT NULL
    GROUP BY topic, partition_no, message_key
    ORDER BY topic, partition_no, top_key_count DESC, top_key
)
SELECT topic, partition_no, count(*) AS message_count,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes, top_key, top_key_count,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM topic_messages LEFT JOIN top_keys USING (topic, partition_no)
GROUP BY topic, partition_no, top_key, top_key_count
