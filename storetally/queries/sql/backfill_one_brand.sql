SELECT traffic.*,
    (coalesce((2000000 * sessions_with_cart_additions + sessions)
        // nullif(2 * sessions, 0), 0) * 0.0001)::DECIMAL(18, 4)
        AS add_to_cart_rate_pct,
    (coalesce((2000000 * orders + sessions) // nullif(2 * sessions, 0), 0) * 0.0001)::DECIMAL(18, 4)
        AS conversion_rate_pct
FROM (
    SELECT brand, date, landing_page_path, utm_campaign, nullif(referrer_name, '') AS referrer_name, product_id,
        sum(visit_count)::BIGINT AS sessions, sum(cart_count)::BIGINT AS sessions_with_cart_additions
    FROM season_facts LEFT JOIN synced_owners USING (brand, path_key)
    WHERE report = 'daily_dims' AND utm_campaign <> ''
        AND brand = (SELECT brand FROM configured ORDER BY brand_index, brand LIMIT 1)
    GROUP BY 1, 2, 3, 4, 5, 6
) traffic
LEFT JOIN day_orders USING (brand, date, product_id)
