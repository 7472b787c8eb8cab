SELECT *,
    (coalesce((2000000 * sessions_with_cart_additions + sessions)
        // nullif(2 * sessions, 0), 0) * 0.0001)::DECIMAL(18, 4)
        AS add_to_cart_rate_pct,
    (coalesce((2000000 * orders + sessions) // nullif(2 * sessions, 0), 0) * 0.0001)::DECIMAL(18, 4)
        AS conversion_rate_pct,
    (sign(total_sales) * (((200 * abs(total_sales))::BIGINT + orders) // nullif(2 * orders, 0)) * 0.01)::DECIMAL(18, 2)
        AS average_order_value
FROM (
    SELECT brand, date, count(session_id) AS sessions, count(*) FILTER (added_to_cart) AS sessions_with_cart_additions,
        count(DISTINCT order_id) AS orders, coalesce(sum(units), 0)::BIGINT AS units_sold,
        coalesce(sum(net), 0)::DECIMAL(18, 2) AS total_sales
    FROM (SELECT * FROM visits UNION ALL BY NAME SELECT * FROM sales_lines)
    GROUP BY ALL
)
