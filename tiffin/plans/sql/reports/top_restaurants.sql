SELECT restaurantId, count(*) AS order_count
FROM order_placed_events
GROUP BY restaurantId
ORDER BY order_count DESC, restaurantId NULLS LAST
LIMIT 10
