-- The finite values of the measures that the reports describe.
SELECT *
FROM (
    SELECT 'totalAmount' AS measure, totalAmount AS x FROM order_placed_events
    UNION ALL SELECT 'delivery_time', minutes FROM timed_deliveries
    UNION ALL SELECT 'foodRating', foodRating::DOUBLE FROM review_events
    UNION ALL SELECT 'deliveryRating', deliveryRating::DOUBLE FROM review_events
    UNION ALL SELECT 'overallRating', overallRating::DOUBLE FROM review_events
)
WHERE isfinite(x)
