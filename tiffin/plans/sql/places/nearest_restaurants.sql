WITH distances AS (
    SELECT c.id AS customerId, r.id AS restaurantId,
           pow(sin(radians(r.lat - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(r.lat))
           * pow(sin(radians(r.lon - c.lon) / 2), 2) AS h,
           2 * 6371 * asin(sqrt(least(1, h))) AS distance_km
    FROM profile_locations c
    JOIN profile_locations r ON r.lat BETWEEN c.lat - 0.1 AND c.lat + 0.1
    WHERE c.kind = 'customer' AND r.kind = 'restaurant'
)
SELECT customerId, row_number() OVER nearest::INTEGER AS rank, restaurantId, distance_km
FROM distances
WHERE distance_km <= 5
WINDOW nearest AS (PARTITION BY customerId ORDER BY distance_km, restaurantId)
QUALIFY rank <= 3
