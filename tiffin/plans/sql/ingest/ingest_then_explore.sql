WITH placed AS (
    FROM logged_order_placed_events
), reviews AS (
    FROM logged_review_events
), rides AS (
    SELECT hour, (floor(epoch(actualDeliveryTime)) - floor(epoch(timestamp))) / 60 AS minutes
    FROM logged_order_delivery_events
)
SELECT 'rows' AS section, 'order_placed_events' AS label, count(*)::DOUBLE AS value FROM placed
UNION ALL SELECT 'rows', 'order_delivery_events', count(*) FROM rides
UNION ALL SELECT 'rows', 'review_events', count(*) FROM reviews
UNION ALL SELECT 'mean', 'totalAmount', avg(totalAmount) FILTER (isfinite(totalAmount)) FROM placed
UNION ALL SELECT 'mean', 'delivery_time', avg(minutes) FROM rides
UNION ALL SELECT 'mean', 'foodRating', avg(foodRating) FILTER (isfinite(foodRating)) FROM reviews
UNION ALL
SELECT 'mean', 'deliveryRating', avg(deliveryRating) FILTER (isfinite(deliveryRating)) FROM reviews
UNION ALL
SELECT 'mean', 'overallRating', avg(overallRating) FILTER (isfinite(overallRating)) FROM reviews
UNION ALL SELECT 'orders_by_hour', hour::VARCHAR, count(*) FROM placed GROUP BY hour
UNION ALL SELECT 'delivery_by_hour', hour::VARCHAR, avg(minutes) FROM rides GROUP BY hour
UNION ALL (
    SELECT 'top_restaurants', restaurantId, count(*)
    FROM placed
    GROUP BY restaurantId
    ORDER BY count(*) DESC, restaurantId NULLS LAST
    LIMIT 10
)
