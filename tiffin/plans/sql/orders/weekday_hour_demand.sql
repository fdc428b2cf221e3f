WITH timed AS (
    SELECT dayofweek(timestamp) * 24 + hour(timestamp) AS cell, customerId, totalAmount,
           count(*) OVER (PARTITION BY date_trunc('hour', timestamp)) AS in_that_hour
    FROM order_placed_events
)
SELECT (cell // 24 + 1)::INTEGER AS weekday, (cell % 24)::INTEGER AS hour,
       count(in_that_hour) AS order_count, count(DISTINCT customerId) AS customer_count,
       coalesce(max(in_that_hour), 0) AS peak_count,
       avg(totalAmount) FILTER (isfinite(totalAmount)) AS mean_amount
FROM range(168) cells(cell) LEFT JOIN timed USING (cell)
GROUP BY cell
