SELECT restaurantId, time_bucket(INTERVAL 10 MINUTE, timestamp) - to_minutes(back) AS window_start,
       count(*) AS order_count,
       round(coalesce(sum(totalAmount) FILTER (isfinite(totalAmount)), 0), 2) AS revenue
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM logged_order_placed_events)
WHERE restaurantId IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
