-- One row per order, with the smallest value of each field.
SELECT orderId, min(timestamp) AS placed_at, min(restaurantId) AS restaurantId,
       min(customerId) AS customerId, min(itemIds) AS itemIds,
       min(totalAmount) FILTER (isfinite(totalAmount)) AS totalAmount,
       min(deliveryCost) FILTER (isfinite(deliveryCost)) AS deliveryCost
FROM order_placed_events
WHERE orderId IS NOT NULL
GROUP BY orderId
