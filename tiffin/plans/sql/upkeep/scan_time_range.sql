SELECT timestamp, orderId, restaurantId, totalAmount, year(timestamp)::INTEGER AS year,
       month(timestamp)::INTEGER AS month, day(timestamp)::INTEGER AS day,
       hour(timestamp)::INTEGER AS hour
FROM order_placed_events
WHERE timestamp >= TIMESTAMPTZ '2024-11-29 17:30:00+00'
  AND timestamp < TIMESTAMPTZ '2024-12-02 06:15:00+00'
