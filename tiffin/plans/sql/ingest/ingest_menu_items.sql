SELECT id, timestamp, restaurantID, name, description, price, prepTime, category, type, popularity,
       prepComplexity, ingredients, isDiscountEligible, year, month, day, hour
FROM logged_menu_item_created_events
