WITH pickups AS (
    SELECT orderId, min(pickupTime) AS picked_up_at FROM order_pickup_events GROUP BY orderId
), cancellations AS (
    SELECT orderId, min(cancellationTime) AS cancelled_at
    FROM order_cancellation_events
    GROUP BY orderId
), reviews AS (
    SELECT orderId, min(overallRating) FILTER (isfinite(overallRating)) AS overallRating
    FROM review_events
    GROUP BY orderId
)
SELECT orderId, restaurantId, customerId, totalAmount, placed_at, picked_up_at, delivered_at,
       cancelled_at, overallRating,
       CASE
           WHEN delivered_at IS NOT NULL THEN 'delivered'
           WHEN cancelled_at IS NOT NULL THEN 'cancelled'
           WHEN picked_up_at IS NOT NULL THEN 'picked_up'
           WHEN placed_at IS NOT NULL THEN 'placed'
           ELSE 'unknown'
       END AS outcome
FROM placed_orders
FULL JOIN pickups USING (orderId)
FULL JOIN handovers USING (orderId)
FULL JOIN cancellations USING (orderId)
FULL JOIN reviews USING (orderId)
WHERE orderId IS NOT NULL
