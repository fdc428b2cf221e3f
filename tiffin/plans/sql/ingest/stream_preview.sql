-- Watching a topic does not change what is landed.
SELECT * FROM landed_orders
