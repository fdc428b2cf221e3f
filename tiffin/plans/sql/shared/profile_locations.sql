-- The latest usable location of each customer and each restaurant.
SELECT DISTINCT ON (kind, id) kind, id, location.lat AS lat, location.lon AS lon
FROM (
    SELECT 'customer' AS kind, id, timestamp, location FROM user_created_events
    UNION ALL
    SELECT 'restaurant', id, timestamp, location FROM restaurant_created_events
)
WHERE id IS NOT NULL AND abs(location.lat) <= 90 AND abs(location.lon) <= 180
  AND (location.lat <> 0 OR location.lon <> 0)
ORDER BY kind, id, timestamp DESC NULLS LAST, lat DESC, lon DESC
