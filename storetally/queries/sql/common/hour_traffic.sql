-- Visits and cart visits per product and hour.
SELECT brand, date, hour, product_id, max(product_title) AS product_title,
    count(*) AS sessions, count(*) FILTER (added_to_cart) AS sessions_with_cart_additions
FROM product_visits
GROUP BY ALL
