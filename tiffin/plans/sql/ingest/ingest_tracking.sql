SELECT topic, timestamp, eventType, orderId, partnerId, deliveryPartnerId, restaurantId,
       customerId, userId, currentOrder, status, point.lat AS lat, point.lon AS lon, speed,
       updateTime, pickupTime, estimatedDeliveryTime, nextCheckTime, year, month, day, hour
FROM (
    SELECT *, newLocation AS point FROM logged_partner_location_events
    UNION ALL BY NAME SELECT *, currentLocation AS point FROM logged_order_in_transit_events
    UNION ALL BY NAME SELECT *, current_location AS point FROM logged_delivery_status_check_events
)
