WITH sales AS (
    SELECT restaurantId, item AS item_id, count(*) AS units, count(DISTINCT orderId) AS order_count
    FROM ordered_units
    WHERE restaurantId IS NOT NULL
    GROUP BY ALL
), names AS (
    SELECT DISTINCT ON (id) id AS item_id, name
    FROM menu_item_created_events
    WHERE name IS NOT NULL
    ORDER BY id, timestamp DESC NULLS LAST, name DESC
)
SELECT restaurantId, row_number() OVER best::INTEGER AS rank, item_id, name, units, order_count
FROM sales LEFT JOIN names USING (item_id)
WINDOW best AS (PARTITION BY restaurantId ORDER BY units DESC, item_id)
QUALIFY rank <= 3
