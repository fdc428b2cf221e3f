-- The logged events of an order's life that have an order and a time.
SELECT *
FROM (
    SELECT orderId, topic, timestamp AS time FROM logged_order_placed_events
    UNION SELECT orderId, topic, timestamp FROM logged_order_preparation_events
    UNION SELECT orderId, topic, timestamp FROM logged_order_ready_events
    UNION SELECT orderId, topic, timestamp FROM logged_delivery_partner_assignment_events
    UNION SELECT orderId, topic, timestamp FROM logged_order_pickup_events
    UNION SELECT orderId, topic, actualDeliveryTime FROM logged_order_delivery_events
    UNION SELECT orderId, topic, timestamp FROM logged_order_cancellation_events
)
WHERE orderId IS NOT NULL AND time IS NOT NULL
