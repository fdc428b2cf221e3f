SELECT section, label, value FROM report_sections WHERE measure = 'totalAmount'
UNION ALL
SELECT 'by_hour', hour(timestamp)::VARCHAR, count(*) FROM order_placed_events GROUP BY ALL
UNION ALL (
    SELECT 'top_restaurants', restaurantId, count(*)
    FROM order_placed_events
    GROUP BY restaurantId
    ORDER BY count(*) DESC, restaurantId NULLS LAST
    LIMIT 10
)
