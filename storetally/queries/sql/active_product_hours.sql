SELECT brand, date, hour, product_id, sessions IS NOT NULL AS has_traffic, orders IS NOT NULL AS has_sales
FROM hour_traffic FULL JOIN hour_sales USING (brand, date, hour, product_id)
