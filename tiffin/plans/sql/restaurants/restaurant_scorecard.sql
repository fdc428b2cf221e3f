WITH cancellations AS (
    SELECT DISTINCT orderId, true AS cancelled FROM order_cancellation_events
), ratings AS (
    SELECT orderId, min(foodRating) AS rating
    FROM review_events
    WHERE isfinite(foodRating)
    GROUP BY orderId
)
SELECT restaurantId, count(*) AS order_count, count(DISTINCT customerId) AS customer_count,
       round(coalesce(sum(totalAmount), 0), 2) AS revenue,
       count(cancelled) / count(*) AS cancel_rate, count(delivered_at) AS delivered_count,
       count(*) FILTER (delivered_at > promised_at) AS late_count, avg(rating) AS food_rating
FROM placed_orders
LEFT JOIN cancellations USING (orderId)
LEFT JOIN handovers USING (orderId)
LEFT JOIN ratings USING (orderId)
WHERE restaurantId IS NOT NULL
GROUP BY restaurantId
