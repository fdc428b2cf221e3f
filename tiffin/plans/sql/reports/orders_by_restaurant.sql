SELECT restaurantId, count(*) AS order_count FROM order_placed_events GROUP BY restaurantId
