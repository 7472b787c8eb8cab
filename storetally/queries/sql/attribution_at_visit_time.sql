WITH holders AS (
    SELECT brand, landing_page_path AS path_key, run_at, arg_max(product_id, (page, position)) AS product_then
    FROM synced_products
    GROUP BY ALL
)
SELECT v.brand, date, product_then, catalog_id AS product_now, count(*) AS sessions
FROM visits v
ASOF LEFT JOIN holders h ON h.brand = v.brand AND h.path_key = v.path_key AND v.started_at >= h.run_at
LEFT JOIN path_owners m ON m.brand = v.brand AND m.path_key = v.path_key
WHERE coalesce(product_then, catalog_id) IS NOT NULL
GROUP BY ALL
