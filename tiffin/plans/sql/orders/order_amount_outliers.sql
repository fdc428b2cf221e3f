WITH amounts AS (
    SELECT orderId, restaurantId, totalAmount
    FROM order_placed_events
    WHERE restaurantId IS NOT NULL AND isfinite(totalAmount)
), quartiles AS (
    SELECT restaurantId, quantile_disc(totalAmount, 0.25) AS q1,
           quantile_disc(totalAmount, 0.75) AS q3
    FROM amounts
    GROUP BY restaurantId
)
SELECT *, if(totalAmount < q1, 'low', 'high') AS side
FROM amounts JOIN quartiles USING (restaurantId)
WHERE totalAmount NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
