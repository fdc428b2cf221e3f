WITH restaurants AS (
    SELECT DISTINCT ON (id) id AS restaurantId, town, cuisines
    FROM restaurant_created_events
    ORDER BY id, timestamp DESC NULLS LAST, town DESC NULLS LAST, cuisines DESC NULLS LAST
), customers AS (
    SELECT DISTINCT ON (id) id AS customerId, dietRestrictions
    FROM user_created_events
    ORDER BY id, timestamp DESC NULLS LAST, dietRestrictions DESC NULLS LAST
)
SELECT partition_no, offset_no, orderId, restaurantId, customerId, totalAmount, town, cuisines,
       dietRestrictions
FROM logged_order_placed_events
LEFT JOIN restaurants USING (restaurantId)
LEFT JOIN customers USING (customerId)
