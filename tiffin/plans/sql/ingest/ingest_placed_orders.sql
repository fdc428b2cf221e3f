SELECT * FROM landed_orders
