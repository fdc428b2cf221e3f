SELECT DISTINCT ON (id) id, timestamp, name, town, rating, capacity
FROM (FROM restaurant_created_events UNION ALL BY NAME FROM logged_restaurant_created_events)
WHERE id IS NOT NULL
ORDER BY id, timestamp DESC NULLS LAST, capacity DESC NULLS LAST, rating DESC NULLS LAST,
         name DESC NULLS LAST, town DESC NULLS LAST
