SELECT brand, date, hour,
    coalesce(nullif(landing_page_type, ''), 'Unknown') AS landing_page_type, landing_page_path,
    nullif(utm_source, '') AS utm_source, nullif(utm_medium, '') AS utm_medium,
    nullif(utm_campaign, '') AS utm_campaign, nullif(utm_content, '') AS utm_content,
    nullif(utm_term, '') AS utm_term, nullif(referrer_name, '') AS referrer_name,
    product_id, product_title, visit_count AS sessions, cart_count AS sessions_with_cart_additions
FROM sound_rows LEFT JOIN path_owners USING (brand, path_key)
WHERE report = 'hourly_dims' AND landing_page_path <> ''
