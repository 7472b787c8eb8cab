SELECT brand, utm_campaign, catalog_id AS product_id, count(*) AS sessions,
    min(date) AS first_date, max(date) AS last_date,
    ((2000000 * count(*) + total) // nullif(2 * total, 0) * 0.0001)::DECIMAL(18, 4) AS campaign_share_pct
FROM product_visits
JOIN (SELECT brand, utm_campaign, count(*) AS total FROM visits GROUP BY ALL) USING (brand, utm_campaign)
WHERE utm_campaign <> '' AND status IS DISTINCT FROM 'active'
GROUP BY brand, utm_campaign, catalog_id, total
