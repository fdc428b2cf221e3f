WITH amounts AS (
    SELECT restaurantId, if(isfinite(totalAmount), totalAmount, NULL) AS x FROM order_placed_events
)
SELECT restaurantId, count(*) AS order_count, count(x) AS amount_count, avg(x) AS mean,
       stddev_samp(x) AS stddev, min(x) AS minimum, quantile_disc(x, 0.25) AS p25,
       quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.75) AS p75, max(x) AS maximum
FROM amounts
GROUP BY restaurantId
