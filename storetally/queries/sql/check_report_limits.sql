WITH report_lines AS (
    SELECT brand, date, 'path' AS report, landing_page_path, path_key, NULL AS utm_campaign, NULL AS referrer_name,
        sum(visit_count) AS visit_total, sum(cart_count) AS cart_total
    FROM stored_facts GROUP BY ALL
    UNION ALL
    SELECT brand, date, 'campaign', landing_page_path, path_key, utm_campaign, referrer_name,
        sum(visit_count), sum(cart_count)
    FROM stored_facts WHERE utm_campaign IS NOT NULL GROUP BY ALL
), breaches AS (
    SELECT brand, date, report, visit_total, unnest([
        if((2000000 * greatest(cart_total, orders) + visit_total) // nullif(2 * visit_total, 0) >= 10000000,
            'rate_overflow', NULL),
        if(report = 'campaign' AND product_id IS NULL, 'no_product', NULL),
        if(report = 'campaign' AND referrer_name IS NULL, 'no_referrer', NULL)
    ]) AS rule
    FROM report_lines LEFT JOIN path_owners USING (brand, path_key) LEFT JOIN day_orders USING (brand, date, product_id)
)
SELECT brand, date, report, rule, count(*) AS row_count, sum(visit_total)::BIGINT AS sessions
FROM breaches
WHERE rule IS NOT NULL
GROUP BY ALL
