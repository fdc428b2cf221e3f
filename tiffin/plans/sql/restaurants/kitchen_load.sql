WITH closings AS (
    SELECT orderId, min(closed_at) AS closed_at
    FROM (
        SELECT orderId, pickupTime AS closed_at FROM order_pickup_events
        UNION ALL SELECT orderId, cancellationTime FROM order_cancellation_events
    )
    GROUP BY orderId
), spans AS (
    FROM placed_orders JOIN closings USING (orderId)
    WHERE restaurantId IS NOT NULL AND closed_at > placed_at
), loads AS (
    SELECT o.orderId, o.restaurantId, o.placed_at, count(*) AS open_orders
    FROM spans o
    JOIN spans other ON other.restaurantId = o.restaurantId
        AND other.placed_at <= o.placed_at AND o.placed_at < other.closed_at
    GROUP BY ALL
), reports AS (
    SELECT restaurantId, timestamp, max(capacity) AS capacity
    FROM restaurant_status_events
    WHERE timestamp IS NOT NULL AND capacity IS NOT NULL
    GROUP BY ALL
)
SELECT orderId, l.restaurantId, open_orders, capacity, open_orders > capacity AS overloaded
FROM loads l
ASOF LEFT JOIN reports r ON r.restaurantId = l.restaurantId AND r.timestamp <= l.placed_at
