WITH rides AS (
    SELECT orderId, min(minutes) AS minutes
    FROM timed_deliveries
    WHERE minutes IS NOT NULL
    GROUP BY orderId
), trips AS (
    SELECT minutes, deliveryCost, deliveryAddress.lat AS to_lat, deliveryAddress.lon AS to_lon,
           pow(sin(radians(to_lat - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lon - lon) / 2), 2) AS h
    FROM order_placed_events
    JOIN rides USING (orderId)
    JOIN profile_locations ON kind = 'restaurant' AND id = restaurantId
    WHERE abs(to_lat) <= 90 AND abs(to_lon) <= 180 AND (to_lat <> 0 OR to_lon <> 0)
)
SELECT least(10, floor(2 * 6371 * asin(sqrt(least(1, h)))))::INTEGER AS km_band,
       count(*) AS order_count, avg(minutes) AS mean_minutes,
       quantile_disc(minutes, 0.9) AS p90_minutes,
       avg(deliveryCost) FILTER (isfinite(deliveryCost)) AS mean_cost
FROM trips
GROUP BY km_band
