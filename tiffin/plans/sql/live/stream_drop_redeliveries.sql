SELECT DISTINCT ON (value) orderId, timestamp, restaurantId, customerId, totalAmount
FROM logged_order_placed_events
WHERE orderId IS NOT NULL
