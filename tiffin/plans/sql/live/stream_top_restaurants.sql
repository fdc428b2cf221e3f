WITH counts AS (
    SELECT timestamp::DATE AS order_date, restaurantId, count(DISTINCT orderId) AS order_count
    FROM logged_order_placed_events
    WHERE orderId IS NOT NULL AND restaurantId IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT order_date, row_number() OVER busiest::INTEGER AS rank, restaurantId, order_count
FROM counts
WINDOW busiest AS (PARTITION BY order_date ORDER BY order_count DESC, restaurantId)
QUALIFY rank <= 10
