WITH pings AS (
    SELECT DISTINCT ON (partnerId, orderId, timestamp) partnerId, orderId, timestamp,
           newLocation.lat::DOUBLE AS lat, newLocation.lon::DOUBLE AS lon
    FROM partner_location_events
    WHERE partnerId IS NOT NULL AND orderId IS NOT NULL AND timestamp IS NOT NULL
      AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
    ORDER BY ALL
), neighbours AS (
    SELECT *, lag(lat) OVER in_order AS from_lat, lag(lon) OVER in_order AS from_lon,
           (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER in_order)) / 3.6e9 AS hours
    FROM pings
    WINDOW in_order AS (PARTITION BY partnerId, orderId ORDER BY timestamp)
), legs AS (
    SELECT *, pow(sin(radians(lat - from_lat) / 2), 2) + cos(radians(from_lat)) * cos(radians(lat))
              * pow(sin(radians(lon - from_lon) / 2), 2) AS h,
           2 * 6371 * asin(sqrt(if(h > 1, 1, h))) AS km
    FROM neighbours
)
SELECT partnerId, orderId, count(*) AS ping_count, min(timestamp) AS started_at,
       max(timestamp) AS ended_at, coalesce(sum(km) FILTER (km / hours <= 150), 0) AS distance_km,
       count(*) FILTER (km / hours > 150) AS jump_count
FROM legs
GROUP BY partnerId, orderId
