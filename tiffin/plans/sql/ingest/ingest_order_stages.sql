SELECT topic, timestamp, eventType, orderId, restaurantId, deliveryPartnerId, userId, status,
       prepStartTime, estimatedPickupTime, pickupTime, estimatedDeliveryTime, actualDeliveryTime,
       cancellationTime, year, month, day, hour
FROM (
    FROM logged_order_preparation_events
    UNION ALL BY NAME FROM logged_order_ready_events
    UNION ALL BY NAME FROM logged_delivery_partner_assignment_events
    UNION ALL BY NAME FROM logged_order_pickup_events
    UNION ALL BY NAME FROM logged_order_delivery_events
    UNION ALL BY NAME FROM logged_order_cancellation_events
)
