WITH events AS (
    SELECT orderId, broker_time, restaurantId, timestamp AS placed_at
    FROM logged_order_placed_events
    UNION ALL BY NAME
    SELECT orderId, broker_time, actualDeliveryTime AS closed_at FROM logged_order_delivery_events
    UNION ALL BY NAME
    SELECT orderId, broker_time, cancellationTime AS closed_at FROM logged_order_cancellation_events
), progress AS (
    SELECT orderId, min(restaurantId) AS restaurantId, min(placed_at) AS placed_at,
           min(closed_at) AS closed_at
    FROM events
    WHERE orderId IS NOT NULL
    GROUP BY orderId
)
SELECT *
FROM progress
WHERE coalesce(closed_at, (SELECT max(broker_time) FROM events)) > placed_at + INTERVAL 60 MINUTE
