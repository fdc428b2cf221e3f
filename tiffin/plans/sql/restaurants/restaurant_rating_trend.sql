WITH ratings AS (
    SELECT restaurantId, timestamp::DATE AS given_on, overallRating::DOUBLE AS rating
    FROM review_events
    WHERE restaurantId IS NOT NULL AND timestamp IS NOT NULL AND isfinite(overallRating)
), earlier AS (
    SELECT restaurantId, review_date, rating, review_date - given_on AS age
    FROM (SELECT DISTINCT restaurantId, given_on AS review_date FROM ratings)
    JOIN ratings USING (restaurantId)
    WHERE age >= 0
)
SELECT restaurantId, review_date, count(*) FILTER (age = 0) AS day_count,
       avg(rating) FILTER (age = 0) AS day_mean, count(*) FILTER (age <= 6) AS week_count,
       avg(rating) FILTER (age <= 6) AS week_mean, avg(rating) AS running_mean
FROM earlier
GROUP BY restaurantId, review_date
