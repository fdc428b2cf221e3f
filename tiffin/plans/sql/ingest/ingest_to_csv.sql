SELECT topic, timestamp, orderId, itemIds, totalAmount, paymentMethod, deliveryAddress.lat AS lat,
       deliveryAddress.lon AS lon, reviewId, overallRating, comment
FROM (FROM logged_order_placed_events UNION ALL BY NAME FROM logged_review_events)
