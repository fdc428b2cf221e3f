WITH estimates AS (
    SELECT orderId, timestamp, max(estimatedDeliveryTime) AS estimate
    FROM (
        FROM logged_order_pickup_events
        UNION ALL BY NAME FROM logged_order_in_transit_events
        UNION ALL BY NAME FROM logged_delivery_status_check_events
    )
    WHERE orderId IS NOT NULL AND timestamp IS NOT NULL AND estimatedDeliveryTime IS NOT NULL
    GROUP BY ALL
), shifts AS (
    SELECT *, (epoch_us(estimate) - epoch_us(lag(estimate) OVER in_order)) / 1e6 AS shift
    FROM estimates
    WINDOW in_order AS (PARTITION BY orderId ORDER BY timestamp)
)
SELECT orderId, count(*) AS estimate_count, arg_min(estimate, timestamp) AS first_estimate,
       arg_max(estimate, timestamp) AS last_estimate,
       count(*) FILTER (abs(shift) >= 60) AS revision_count, max(shift) AS largest_shift
FROM shifts
GROUP BY orderId
