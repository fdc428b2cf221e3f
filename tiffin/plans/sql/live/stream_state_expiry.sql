WITH counted AS (
    SELECT body ->> '$.orderId' AS orderId, broker_time,
           list_position([
               'order_placed_events', 'order_preparation_events',
               'delivery_partner_assignment_events', 'order_ready_events', 'order_pickup_events',
               'order_in_transit_events', 'order_cancellation_events', 'order_delivery_events'
           ], topic) AS stage_no
    FROM payloads
    WHERE stage_no IS NOT NULL AND orderId IS NOT NULL
), gaps AS (
    SELECT *, broker_time - lag(broker_time) OVER (PARTITION BY orderId ORDER BY broker_time) AS gap
    FROM counted
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTES)
                  OVER (PARTITION BY orderId ORDER BY broker_time) AS entry_no
    FROM gaps
)
SELECT orderId, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       max(stage_no)::INTEGER AS stage_no, count(*) AS message_count,
       (SELECT max(broker_time) FROM counted) > max(broker_time) + INTERVAL 70 MINUTES AS expired
FROM numbered
GROUP BY orderId, entry_no
