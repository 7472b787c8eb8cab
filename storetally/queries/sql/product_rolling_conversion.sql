WITH activity AS (
    SELECT brand, product_id, date, session_id, added_to_cart FROM product_visits
    UNION ALL BY NAME
    SELECT brand, product_id, date, order_id FROM sales_lines
)
SELECT *,
    ((2000000 * carts_7d + sessions_7d) // nullif(2 * sessions_7d, 0) * 0.0001)::DECIMAL(18, 4) AS add_to_cart_rate_pct,
    ((2000000 * orders_7d + sessions_7d) // nullif(2 * sessions_7d, 0) * 0.0001)::DECIMAL(18, 4) AS conversion_rate_pct
FROM (
    SELECT brand, product_id, active.date, count(session_id) AS sessions_7d,
        count(*) FILTER (added_to_cart) AS carts_7d, count(DISTINCT order_id) AS orders_7d
    FROM (SELECT DISTINCT brand, product_id, date FROM activity) active
    JOIN activity USING (brand, product_id)
    WHERE activity.date BETWEEN active.date - 6 AND active.date
    GROUP BY ALL
)
