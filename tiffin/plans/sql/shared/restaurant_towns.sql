-- Each restaurant's latest town.
SELECT DISTINCT ON (id) id AS restaurantId, town
FROM restaurant_created_events
WHERE id IS NOT NULL AND town IS NOT NULL
ORDER BY id, timestamp DESC NULLS LAST, town DESC
