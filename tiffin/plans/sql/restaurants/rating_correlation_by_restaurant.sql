SELECT restaurantId, x, y, count(a) AS pair_count,
       CASE
           WHEN min(a) < max(a) AND min(b) < max(b) THEN if(abs(corr(a, b)) <= 1e-9, 0, corr(a, b))
       END AS r
FROM rating_pairs
WHERE restaurantId IS NOT NULL AND x <> y AND x <> 'overallRating' AND y <> 'foodRating'
GROUP BY restaurantId, x, y
