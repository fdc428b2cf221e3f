SELECT date_trunc('hour', timestamp) AS window_start, count(*) AS order_count,
       round(coalesce(sum(totalAmount) FILTER (isfinite(totalAmount)), 0), 2) AS revenue
FROM logged_order_placed_events
WHERE timestamp BETWEEN broker_time - INTERVAL 10 MINUTE AND broker_time + INTERVAL 10 MINUTE
GROUP BY ALL
