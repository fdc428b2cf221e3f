WITH announcements AS (
    SELECT id, timestamp, max(price) AS price
    FROM (FROM menu_item_created_events UNION ALL BY NAME FROM logged_menu_item_created_events)
    WHERE id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price)
    GROUP BY ALL
), changes AS (
    FROM announcements
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY id ORDER BY timestamp)
)
SELECT id, row_number() OVER in_order::INTEGER AS version, price, timestamp AS valid_from,
       lead(timestamp) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY timestamp)
