WITH transitions AS (
    SELECT orderId, lag(topic) OVER in_order AS from_topic, topic AS to_topic,
           (epoch_us(time) - epoch_us(lag(time) OVER in_order)) / 1e6 AS seconds
    FROM stage_events
    WINDOW in_order AS (PARTITION BY orderId ORDER BY time, topic)
)
SELECT from_topic, to_topic, count(*) AS transition_count, count(DISTINCT orderId) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_topic) AS share,
       quantile_disc(seconds, 0.5) AS median_seconds
FROM transitions
WHERE from_topic IS NOT NULL
GROUP BY from_topic, to_topic
