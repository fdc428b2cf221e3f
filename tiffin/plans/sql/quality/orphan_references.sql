WITH used(link, id, target) AS (
    SELECT 1, customerId, 'users' FROM order_placed_events
    UNION ALL SELECT 2, restaurantId, 'restaurants' FROM order_placed_events
    UNION ALL SELECT 3, restaurantID, 'restaurants' FROM menu_item_created_events
    UNION ALL SELECT 4, partnerId, 'couriers' FROM partner_location_events
    UNION ALL SELECT 5, orderId, 'orders' FROM order_delivery_events
    UNION ALL SELECT 6, orderId, 'orders' FROM review_events
), known(id, target) AS (
    SELECT id, 'users' FROM user_created_events
    UNION SELECT id, 'restaurants' FROM restaurant_created_events
    UNION SELECT id, 'couriers' FROM delivery_partner_created_events
    UNION SELECT orderId, 'orders' FROM order_placed_events
), links(link, reference) AS (
    VALUES (1, 'order_placed_events.customerId'), (2, 'order_placed_events.restaurantId'),
           (3, 'menu_item_created_events.restaurantID'), (4, 'partner_location_events.partnerId'),
           (5, 'order_delivery_events.orderId'), (6, 'review_events.orderId')
)
SELECT reference, count(u.target) AS row_count, count(u.target) - count(u.id) AS null_count,
       count(u.id) FILTER (k.id IS NULL) AS orphan_rows,
       count(DISTINCT u.id) FILTER (k.id IS NULL) AS orphan_ids
FROM links
LEFT JOIN used u USING (link)
LEFT JOIN known k ON k.id = u.id AND k.target = u.target
GROUP BY reference
