-- Traffic beside sales per product and hour.
SELECT brand, date, hour, product_id, coalesce(t.product_title, s.product_title, 'Unknown') AS product_title,
    coalesce(t.sessions, 0) AS sessions, coalesce(t.sessions_with_cart_additions, 0) AS sessions_with_cart_additions,
    coalesce(s.orders, 0) AS orders, coalesce(units_sold, 0) AS units_sold, coalesce(total_sales, 0) AS total_sales,
    (coalesce((2000000 * sessions_with_cart_additions + sessions)
        // nullif(2 * sessions, 0), 0) * 0.0001)::DECIMAL(18, 4)
        AS add_to_cart_rate,
    (coalesce((2000000 * orders + sessions) // nullif(2 * sessions, 0), 0) * 0.0001)::DECIMAL(18, 4) AS cvr
FROM hour_traffic t FULL JOIN hour_sales s USING (brand, date, hour, product_id)
