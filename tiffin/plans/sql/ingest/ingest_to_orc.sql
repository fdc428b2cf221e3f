SELECT timestamp, eventType, orderId, deliveryPartnerId, restaurantId, customerId,
       currentLocation.lat AS lat, currentLocation.lon AS lon, estimatedDeliveryTime, pickupTime,
       status, year, month, day, hour
FROM logged_order_in_transit_events
