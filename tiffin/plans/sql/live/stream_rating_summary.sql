WITH ratings AS (
    SELECT restaurantId, unnest(['foodRating', 'deliveryRating', 'overallRating']) AS measure,
           unnest([foodRating, deliveryRating, overallRating])::DOUBLE AS x
    FROM logged_review_events
)
SELECT restaurantId, measure, count(*) AS rating_count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS minimum, max(x) AS maximum
FROM ratings
WHERE restaurantId IS NOT NULL AND isfinite(x)
GROUP BY ALL
