WITH pickups AS (
    SELECT orderId, min(deliveryPartnerId) AS partnerId, min(pickupTime) AS picked_up_at,
           min(estimatedDeliveryTime) AS estimate
    FROM order_pickup_events
    GROUP BY orderId
), trips AS (
    SELECT partnerId, (epoch_us(delivered_at) - epoch_us(picked_up_at)) / 6e7 AS ride,
           (epoch_us(delivered_at) - epoch_us(estimate)) / 6e7 AS lateness
    FROM pickups JOIN handovers USING (orderId)
    WHERE partnerId IS NOT NULL AND ride IS NOT NULL AND lateness IS NOT NULL
), profiles AS (
    SELECT DISTINCT id AS partnerId, true AS known
    FROM delivery_partner_created_events
    WHERE id IS NOT NULL
)
SELECT partnerId, count(known) > 0 AS has_profile, count(ride) AS trip_count,
       quantile_disc(ride, 0.5) AS median_ride_minutes,
       quantile_disc(abs(lateness), 0.5) AS median_error_minutes,
       avg((lateness <= 0)::INTEGER) AS on_time_share
FROM trips FULL JOIN profiles USING (partnerId)
GROUP BY partnerId
