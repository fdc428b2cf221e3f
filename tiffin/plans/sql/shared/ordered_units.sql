-- One row for each unit of each order.
SELECT *
FROM placed_orders, unnest(string_split(regexp_replace(itemIds, '[\[\]" ]', '', 'g'), ',')) u(item)
WHERE item <> ''
