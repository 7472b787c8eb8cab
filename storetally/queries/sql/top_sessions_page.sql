SELECT brand, date,
    (row_number() OVER (
        PARTITION BY brand, date
        ORDER BY visit_count DESC, landing_page_type, landing_page_path, utm_source NULLS FIRST,
            utm_medium NULLS FIRST, utm_campaign NULLS FIRST, utm_content NULLS FIRST, utm_term NULLS FIRST,
            referrer_name NULLS FIRST, snapshot_id
    ))::INT AS position,
    snapshot_id,
    landing_page_type, landing_page_path, utm_source, utm_medium, utm_campaign, utm_content, utm_term, referrer_name,
    visit_count::BIGINT AS sessions, cart_count::BIGINT AS sessions_with_cart_additions
FROM stored_facts
QUALIFY position <= 1000
