WITH waits AS (
    SELECT hour(placed_at)::INTEGER AS hour,
           (floor(epoch(delivered_at)) - floor(epoch(placed_at))) / 60 AS wait,
           if(wait BETWEEN 0 AND 1440, wait, NULL) AS minutes
    FROM placed_orders JOIN handovers USING (orderId)
)
SELECT hour, count(minutes) AS order_count, count(*) - count(minutes) AS implausible_count,
       avg(minutes) AS mean_minutes, quantile_disc(minutes, 0.5) AS p50_minutes,
       quantile_disc(minutes, 0.9) AS p90_minutes
FROM waits
WHERE wait IS NOT NULL
GROUP BY hour
