WITH report_lines AS (
    SELECT brand, date, 'by_type' AS report, sum(visit_count) AS visit_total, sum(cart_count) AS cart_total
    FROM stored_facts LEFT JOIN path_owners USING (brand, path_key)
    GROUP BY brand, date, landing_page_type, coalesce(product_type, 'Unknown')
    UNION ALL
    SELECT brand, date, 'by_path', sum(visit_count), sum(cart_count) FROM stored_facts
    GROUP BY brand, date, landing_page_path
    UNION ALL
    SELECT brand, date, 'by_campaign', sum(visit_count), sum(cart_count) FROM stored_facts
    WHERE utm_campaign IS NOT NULL
    GROUP BY brand, date, landing_page_path, utm_campaign, referrer_name
)
SELECT brand, date, report, db_database, count(*) AS row_count,
    sum(visit_total)::BIGINT AS sessions, sum(cart_total)::BIGINT AS sessions_with_cart_additions
FROM report_lines JOIN configured USING (brand)
GROUP BY ALL
