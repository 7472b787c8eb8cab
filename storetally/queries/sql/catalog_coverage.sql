SELECT *,
    CASE WHEN paths = 0 THEN 'not_in_catalog' WHEN sessions = 0 AND orders = 0 THEN 'idle'
        WHEN orders = 0 THEN 'visited_only' WHEN sessions = 0 THEN 'sold_only' ELSE 'visited_and_sold' END AS coverage
FROM (
    SELECT brand, product_id, count(mapping_id) AS paths, count(session_id) AS sessions,
        count(DISTINCT order_id) AS orders
    FROM (
        SELECT brand, CAST(product_id AS VARCHAR) AS product_id, mapping_id FROM product_mapping
        UNION ALL BY NAME
        SELECT brand, product_id, session_id FROM product_visits
        UNION ALL BY NAME
        SELECT brand, product_id, order_id FROM sales_lines
    )
    GROUP BY ALL
)
