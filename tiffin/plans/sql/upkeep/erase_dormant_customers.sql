WITH stored AS (
    SELECT 'user_created_events' AS table_name, id AS who, timestamp, email, location AS point
    FROM user_created_events
    UNION ALL BY NAME
    SELECT 'order_placed_events' AS table_name, customerId AS who, timestamp, orderId, totalAmount,
           deliveryAddress AS point
    FROM order_placed_events
    UNION ALL BY NAME
    SELECT 'order_delivery_events' AS table_name, userId AS who, timestamp, orderId
    FROM order_delivery_events
    UNION ALL BY NAME
    SELECT 'order_cancellation_events' AS table_name, userId AS who, timestamp, orderId
    FROM order_cancellation_events
    UNION ALL BY NAME
    SELECT 'review_events' AS table_name, customerId AS who, timestamp, orderId, overallRating,
           comment
    FROM review_events
), dormant AS (
    SELECT who FROM stored WHERE who IS NOT NULL
    EXCEPT
    SELECT who FROM stored WHERE timestamp >= TIMESTAMPTZ '2024-12-10 00:00:00+00'
), marked AS (
    SELECT *, coalesce(if(
        who IS NULL,
        orderId IN (SELECT orderId FROM stored SEMI JOIN dormant USING (who)),
        who IN (FROM dormant)
    ), false) AS is_cleared
    FROM stored
)
SELECT table_name, if(is_cleared, NULL, who) AS customer, timestamp, orderId, email, totalAmount,
       overallRating, if(is_cleared, NULL, comment) AS comment,
       if(is_cleared, NULL, point.lat) AS lat, if(is_cleared, NULL, point.lon) AS lon
FROM marked
WHERE NOT (is_cleared AND table_name = 'user_created_events')
