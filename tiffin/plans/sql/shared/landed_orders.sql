SELECT timestamp, eventType, orderId, itemIds, totalAmount, orderPlacedAt, customerId,
       restaurantId, deliveryPartnerID, deliveryCost, paymentMethod,
       deliveryAddress.lat AS deliveryAddress_lat, deliveryAddress.lon AS deliveryAddress_lon,
       reviewGenerated, year, month, day, hour
FROM logged_order_placed_events
