SELECT * EXCLUDE (handle) FROM listed_products
