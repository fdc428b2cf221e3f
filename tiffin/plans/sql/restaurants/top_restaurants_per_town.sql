SELECT town, row_number() OVER busiest::INTEGER AS rank, restaurantId, count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY town) AS share
FROM order_placed_events JOIN restaurant_towns USING (restaurantId)
GROUP BY town, restaurantId
WINDOW busiest AS (PARTITION BY town ORDER BY count(*) DESC, restaurantId)
QUALIFY rank <= 10
