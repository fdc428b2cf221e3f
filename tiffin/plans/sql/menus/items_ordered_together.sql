WITH contents AS (
    SELECT DISTINCT orderId, item
    FROM order_placed_events,
         unnest(string_split(regexp_replace(itemIds, '[\[\]" ]', '', 'g'), ',')) u(item)
    WHERE orderId IS NOT NULL AND item <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM contents
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_count,
       count(*) / a.baskets AS confidence_ab, count(*) / b.baskets AS confidence_ba,
       count(*) * (SELECT count(DISTINCT orderId) FROM contents) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.orderId = b.orderId AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING count(*) >= 3
