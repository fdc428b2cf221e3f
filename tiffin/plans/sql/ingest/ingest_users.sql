SELECT id, timestamp, name, email, joinDate, location.lat AS location_lat,
       location.lon AS location_lon, preferences, dietRestrictions, orderFrequency,
       year, month, day, hour
FROM logged_user_created_events
