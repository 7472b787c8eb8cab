SELECT * FROM day_orders
