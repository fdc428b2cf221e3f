WITH sequenced AS (
    SELECT *, (epoch_us(placed_at) - epoch_us(lag(placed_at) OVER in_order)) / 3.6e9 AS gap
    FROM placed_orders
    WHERE customerId IS NOT NULL AND placed_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY customerId ORDER BY placed_at)
), favourites AS (
    SELECT DISTINCT ON (customerId) customerId, restaurantId AS favourite
    FROM sequenced
    WHERE restaurantId IS NOT NULL
    GROUP BY customerId, restaurantId
    ORDER BY customerId, count(*) DESC, restaurantId
)
SELECT customerId, count(*) AS order_count, max(placed_at) AS last_order,
       round(coalesce(sum(totalAmount), 0), 2) AS spend,
       quantile_disc(gap, 0.5) AS median_gap_hours, favourite,
       (1 + 5 * (rank() OVER (ORDER BY count(*)) - 1) // count(*) OVER ())::INTEGER
           AS frequency_tier
FROM sequenced LEFT JOIN favourites USING (customerId)
GROUP BY customerId, favourite
