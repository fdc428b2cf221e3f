SELECT topic, timestamp, eventType, userId, orderFrequency, lastOrderTime, restaurantId, capacity,
       prepTime, year, month, day, hour
FROM (FROM logged_user_behaviour_events UNION ALL BY NAME FROM logged_restaurant_status_events)
