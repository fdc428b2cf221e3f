-- The correlation of every two ratings.
WITH names AS (SELECT unnest(['foodRating', 'deliveryRating', 'overallRating']) AS name)
SELECT x, y, if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS r
FROM (SELECT one.name AS x, two.name AS y FROM names one, names two)
LEFT JOIN rating_pairs USING (x, y)
GROUP BY x, y
