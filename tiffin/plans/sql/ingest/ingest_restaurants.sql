SELECT id, timestamp, host, name, currency, phone, town, slugName, websiteLogoUrl, offline,
       location.lat AS location_lat, location.lon AS location_lon, cuisines, rating, totalRatings,
       prepTime, minPrepTime, avgPrepTime, pickupEfficiency, menuItemIds, capacity,
       year, month, day, hour
FROM logged_restaurant_created_events
