SELECT *, (coalesce((20000 * sessions_with_cart_additions + sessions)
    // nullif(2 * sessions, 0), 0) * 0.0001)::DECIMAL(18, 4)
    AS add_to_cart_rate
FROM (
    SELECT brand, date, coalesce(nullif(landing_page_type, ''), 'Unknown') AS landing_page_type,
        coalesce(product_type, 'Unknown') AS product_type,
        sum(visit_count)::BIGINT AS sessions, sum(cart_count)::BIGINT AS sessions_with_cart_additions
    FROM season_facts LEFT JOIN synced_owners USING (brand, path_key)
    WHERE report = 'daily_dims' AND date = DATE '2025-11-11'
    GROUP BY 1, 2, 3, 4
)
