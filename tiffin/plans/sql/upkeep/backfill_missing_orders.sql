WITH missing AS (
    SELECT DISTINCT ON (orderId) *
    FROM logged_order_placed_events ANTI JOIN order_placed_events USING (orderId)
    WHERE orderId IS NOT NULL
    ORDER BY orderId, broker_time, partition_no, offset_no
)
SELECT orderId, timestamp, restaurantId, customerId, totalAmount
FROM (FROM order_placed_events UNION ALL BY NAME FROM missing)
