SELECT brand, date,
    coalesce(nullif(landing_page_type, ''), 'Unknown') AS landing_page_type, landing_page_path,
    nullif(utm_source, '') AS utm_source, nullif(utm_medium, '') AS utm_medium,
    nullif(utm_campaign, '') AS utm_campaign, nullif(utm_content, '') AS utm_content,
    nullif(utm_term, '') AS utm_term, nullif(referrer_name, '') AS referrer_name,
    product_id, product_title, visit_count AS sessions, cart_count AS sessions_with_cart_additions
FROM sound_rows LEFT JOIN path_owners USING (brand, path_key)
WHERE report = 'daily_dims' AND landing_page_path <> ''
UNION ALL
SELECT brand, report_date,
    landing_page_type, landing_page_path, utm_source, utm_medium, utm_campaign, utm_content, utm_term, referrer_name,
    product_id, product_title, sessions, sessions_with_cart_additions
FROM session_snapshot stored
WHERE NOT EXISTS (
    SELECT 1 FROM chosen_fetches WHERE report = 'daily_dims' AND brand = stored.brand AND date = stored.report_date)
