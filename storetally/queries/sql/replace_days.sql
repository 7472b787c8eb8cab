SELECT brand, date, count(*) AS row_count,
    sum(visit_count)::BIGINT AS sessions, sum(cart_count)::BIGINT AS sessions_with_cart_additions
FROM (
    SELECT brand, date, count(*) AS visit_count, count(*) FILTER (added_to_cart) AS cart_count
    FROM visits
    WHERE landing_page_path <> '' AND date BETWEEN DATE '2025-09-28' AND DATE '2025-10-11'
    GROUP BY brand, date,
        landing_page_type, landing_page_path, utm_source, utm_medium, utm_campaign, utm_content, utm_term, referrer_name
    UNION ALL
    SELECT brand, date, visit_count, cart_count
    FROM stored_facts
    WHERE date NOT BETWEEN DATE '2025-09-28' AND DATE '2025-10-11'
)
GROUP BY ALL
