-- Each review with every ordered pair of its ratings; both values are null unless both are finite.
WITH listed AS (
    SELECT restaurantId, [
        {name: 'foodRating', rating: foodRating::DOUBLE},
        {name: 'deliveryRating', rating: deliveryRating::DOUBLE},
        {name: 'overallRating', rating: overallRating::DOUBLE}
    ] AS ratings
    FROM review_events
)
SELECT restaurantId, one.name AS x, two.name AS y,
       if(isfinite(one.rating) AND isfinite(two.rating), one.rating, NULL) AS a,
       if(isfinite(one.rating) AND isfinite(two.rating), two.rating, NULL) AS b
FROM listed, unnest(ratings) l(one), unnest(ratings) r(two)
