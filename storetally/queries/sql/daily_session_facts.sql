SELECT brand, date,
    coalesce(nullif(landing_page_type, ''), 'Unknown') AS landing_page_type, landing_page_path,
    nullif(utm_source, '') AS utm_source, nullif(utm_medium, '') AS utm_medium,
    nullif(utm_campaign, '') AS utm_campaign, nullif(utm_content, '') AS utm_content,
    nullif(utm_term, '') AS utm_term, nullif(referrer_name, '') AS referrer_name,
    product_id, product_title, sessions, sessions_with_cart_additions
FROM (
    SELECT brand, date, path_key,
        landing_page_type, landing_page_path, utm_source, utm_medium, utm_campaign, utm_content, utm_term,
            referrer_name,
        count(*) AS sessions, count(*) FILTER (added_to_cart) AS sessions_with_cart_additions
    FROM visits
    WHERE landing_page_path <> ''
    GROUP BY ALL
)
LEFT JOIN path_owners USING (brand, path_key)
