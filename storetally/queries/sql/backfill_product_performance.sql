WITH traffic AS (
    SELECT brand, date, hour, product_id, max(product_title) AS title,
        sum(visit_count)::BIGINT AS landed, sum(cart_count)::BIGINT AS carts
    FROM season_facts JOIN synced_owners USING (brand, path_key)
    WHERE report = 'hourly_dims'
    GROUP BY ALL
), sales AS (
    SELECT hour_sales.*
    FROM hour_sales JOIN chosen_fetches USING (brand, date) JOIN configured USING (brand) JOIN season_days USING (date)
    WHERE report = 'hourly_dims'
)
SELECT brand, date, hour, product_id, coalesce(title, product_title, 'Unknown') AS product_title,
    coalesce(landed, 0) AS sessions, coalesce(carts, 0) AS sessions_with_cart_additions, coalesce(orders, 0) AS orders,
    coalesce(units_sold, 0) AS units_sold, coalesce(total_sales, 0) AS total_sales,
    (coalesce((2000000 * carts + landed) // nullif(2 * landed, 0), 0) * 0.0001)::DECIMAL(18, 4) AS add_to_cart_rate,
    (coalesce((2000000 * orders + landed) // nullif(2 * landed, 0), 0) * 0.0001)::DECIMAL(18, 4) AS cvr
FROM traffic FULL JOIN sales USING (brand, date, hour, product_id)
