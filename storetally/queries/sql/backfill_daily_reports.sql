SELECT traffic.*,
    (coalesce((20000 * sessions_with_cart_additions + sessions) // nullif(2 * sessions, 0), 0) * 0.0001)::DECIMAL(18, 4)
        AS add_to_cart_rate,
    (coalesce((2000000 * sessions_with_cart_additions + sessions)
        // nullif(2 * sessions, 0), 0) * 0.0001)::DECIMAL(18, 4)
        AS add_to_cart_rate_pct,
    (coalesce((2000000 * orders + sessions) // nullif(2 * sessions, 0), 0) * 0.0001)::DECIMAL(18, 4)
        AS conversion_rate_pct
FROM (
    SELECT brand, date, landing_page_path, product_id,
        sum(visit_count)::BIGINT AS sessions, sum(cart_count)::BIGINT AS sessions_with_cart_additions
    FROM season_facts LEFT JOIN synced_owners USING (brand, path_key)
    WHERE report = 'daily_dims'
    GROUP BY ALL
) traffic
LEFT JOIN day_orders USING (brand, date, product_id)
