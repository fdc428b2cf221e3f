SELECT timestamp, eventType, reviewId, orderId, customerId, restaurantId, deliveryPartnerId,
       foodRating, deliveryRating, overallRating, comment, createdAt, orderTotal, deliveryTime,
       year, month, day, hour
FROM logged_review_events
