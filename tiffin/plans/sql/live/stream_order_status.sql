WITH events(orderId, timestamp, stage_no, courier) AS (
    SELECT orderId, timestamp, 1, NULL::VARCHAR FROM logged_order_placed_events
    UNION ALL SELECT orderId, timestamp, 2, NULL FROM logged_order_preparation_events
    UNION ALL
    SELECT orderId, timestamp, 3, deliveryPartnerId FROM logged_delivery_partner_assignment_events
    UNION ALL SELECT orderId, timestamp, 4, NULL FROM logged_order_ready_events
    UNION ALL SELECT orderId, timestamp, 5, NULL FROM logged_order_pickup_events
    UNION ALL SELECT orderId, timestamp, 6, NULL FROM logged_order_in_transit_events
    UNION ALL SELECT orderId, timestamp, 7, NULL FROM logged_order_cancellation_events
    UNION ALL SELECT orderId, timestamp, 8, NULL FROM logged_order_delivery_events
)
SELECT orderId, max(stage_no) AS stage_no, count(*) AS message_count, max(timestamp) AS last_event,
       first(courier ORDER BY timestamp DESC NULLS LAST, courier DESC)
           FILTER (courier IS NOT NULL) AS courier
FROM events
WHERE orderId IS NOT NULL
GROUP BY orderId
