WITH prices AS (
    SELECT id, timestamp, max(price) AS price
    FROM menu_item_created_events
    WHERE timestamp IS NOT NULL AND isfinite(price)
    GROUP BY ALL
)
SELECT orderId, count(*) AS unit_count, count(*) - count(price) AS unpriced_count,
       if(unpriced_count = 0, round(sum(price), 2), NULL) AS list_total,
       abs(totalAmount - (list_total + deliveryCost)) < 0.005 AS matches
FROM ordered_units ASOF LEFT JOIN prices ON id = item AND timestamp <= placed_at
WHERE placed_at IS NOT NULL
GROUP BY orderId, totalAmount, deliveryCost
