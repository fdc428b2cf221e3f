WITH lateness AS (
    SELECT orderId, (floor(epoch(delivered_at)) - floor(epoch(promised_at))) / 60 AS minutes,
           least(30, greatest(-10, 5 * floor(minutes / 5)))::INTEGER AS band
    FROM handovers
    WHERE minutes IS NOT NULL
)
SELECT band, count(*) AS review_count, avg(foodRating) FILTER (isfinite(foodRating)) AS mean_food,
       avg(deliveryRating) FILTER (isfinite(deliveryRating)) AS mean_delivery,
       avg(overallRating) FILTER (isfinite(overallRating)) AS mean_overall
FROM review_events LEFT JOIN lateness USING (orderId)
GROUP BY band
