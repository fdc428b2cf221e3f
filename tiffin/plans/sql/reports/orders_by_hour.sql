SELECT hour(timestamp)::INTEGER AS hour, count(*) AS order_count
FROM order_placed_events
GROUP BY ALL
