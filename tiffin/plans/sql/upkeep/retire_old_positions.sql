SELECT timestamp::DATE AS ping_date, partnerId,
       coalesce(max(timestamp) < TIMESTAMPTZ '2024-12-24 00:00:00+00', false) AS retired,
       count(*) AS ping_count, count(DISTINCT orderId) AS order_count,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM partner_location_events
GROUP BY ping_date, partnerId
