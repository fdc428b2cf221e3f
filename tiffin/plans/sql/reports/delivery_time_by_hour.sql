SELECT hour(timestamp)::INTEGER AS hour, avg(minutes) AS mean_minutes
FROM timed_deliveries
GROUP BY ALL
