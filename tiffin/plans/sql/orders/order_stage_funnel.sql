WITH RECURSIVE stages(stage_no, topic) AS (
    VALUES (1, 'order_placed_events'), (2, 'order_preparation_events'), (3, 'order_ready_events'),
           (4, 'order_pickup_events'), (5, 'order_delivery_events')
), times AS (
    SELECT orderId, stage_no, min(time) AS time
    FROM stage_events JOIN stages USING (topic)
    GROUP BY ALL
), reached AS (
    SELECT *, NULL::DOUBLE AS minutes FROM times WHERE stage_no = 1
    UNION ALL
    SELECT t.*, (epoch_us(t.time) - epoch_us(r.time)) / 6e7
    FROM reached r
    JOIN times t ON t.orderId = r.orderId AND t.stage_no = r.stage_no + 1 AND t.time >= r.time
)
SELECT stage_no, topic, count(orderId) AS order_count,
       count(orderId) / nullif((SELECT count(*) FROM reached WHERE stage_no = 1), 0) AS share,
       quantile_disc(minutes, 0.5) AS p50_minutes, quantile_disc(minutes, 0.9) AS p90_minutes
FROM stages LEFT JOIN reached USING (stage_no)
GROUP BY stage_no, topic
