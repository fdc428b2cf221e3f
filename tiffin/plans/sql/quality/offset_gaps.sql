SELECT topic, partition_no, lag(offset_no) OVER in_order + 1 AS first_missing,
       offset_no - 1 AS last_missing, offset_no - first_missing AS missing_count,
       lag(broker_time) OVER in_order AS paused_at, broker_time AS resumed_at
FROM topic_messages
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing_count > 0
