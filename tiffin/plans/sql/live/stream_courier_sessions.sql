WITH pings AS (
    SELECT partnerId, timestamp, orderId,
           timestamp > lag(timestamp) OVER in_order + INTERVAL 10 MINUTE AS opens
    FROM logged_partner_location_events
    WHERE partnerId IS NOT NULL AND timestamp IS NOT NULL
    WINDOW in_order AS (PARTITION BY partnerId ORDER BY timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY partnerId ORDER BY timestamp) AS session_no
    FROM pings
)
SELECT partnerId, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS ping_count, count(orderId) AS busy_count
FROM numbered
GROUP BY partnerId, session_no
