SELECT DISTINCT ON (partnerId) partnerId, timestamp AS seen_at, newLocation.lat AS lat,
       newLocation.lon AS lon, orderId, status, speed
FROM logged_partner_location_events
WHERE partnerId IS NOT NULL AND timestamp <= broker_time + INTERVAL 10 MINUTE
  AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
ORDER BY partnerId, timestamp DESC, partition_no DESC, offset_no DESC
