WITH counted AS (
    SELECT orderId, timestamp, restaurantId, totalAmount FROM order_placed_events
    UNION
    SELECT orderId, timestamp, restaurantId, totalAmount FROM logged_order_placed_events
)
SELECT timestamp::DATE AS order_date, restaurantId, count(*) AS order_count,
       round(coalesce(sum(totalAmount) FILTER (isfinite(totalAmount)), 0), 2) AS revenue
FROM counted
WHERE orderId IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
