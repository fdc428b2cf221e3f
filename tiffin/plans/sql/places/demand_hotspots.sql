WITH RECURSIVE busy AS (
    SELECT floor(lat * 100)::INTEGER AS cell_y, floor(lon * 100)::INTEGER AS cell_x,
           count(*) AS order_count
    FROM (SELECT unnest(deliveryAddress) FROM order_placed_events)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
    GROUP BY ALL
    HAVING count(*) >= 5
), reachable AS (
    SELECT *, cell_y AS y, cell_x AS x, order_count AS orders FROM busy
    UNION
    SELECT r.cell_y, r.cell_x, r.order_count, b.*
    FROM reachable r
    JOIN busy b ON b.cell_y BETWEEN y - 1 AND y + 1 AND b.cell_x BETWEEN x - 1 AND x + 1
)
SELECT cell_y, cell_x, order_count, min(y) AS area_y, first(x ORDER BY y, x) AS area_x,
       count(*) AS area_cells, sum(orders)::BIGINT AS area_orders
FROM reachable
GROUP BY cell_y, cell_x, order_count
