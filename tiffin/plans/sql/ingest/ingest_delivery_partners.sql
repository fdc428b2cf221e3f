SELECT id, timestamp, name, joinDate, rating, totalRatings, experienceScore, speed, avgSpeed,
       currentOrderID, currentLocation.lat AS currentLocation_lat,
       currentLocation.lon AS currentLocation_lon, status, year, month, day, hour
FROM logged_delivery_partner_created_events
