SELECT s.brand, report_date AS date,
    CASE
        WHEN m.product_id IS NULL THEN if(s.product_id IS NULL, NULL, 'path_unknown')
        WHEN s.product_id IS NULL THEN 'unattributed'
        WHEN s.product_id <> m.product_id THEN 'other_product'
        WHEN s.product_title IS DISTINCT FROM m.product_title THEN 'other_title'
    END AS finding,
    count(*) AS row_count, coalesce(sum(s.sessions), 0)::BIGINT AS sessions
FROM session_snapshot s
LEFT JOIN path_owners m
    ON m.brand = s.brand AND m.path_key = if(landing_page_path = '/', '/', rtrim(landing_page_path, '/'))
WHERE finding IS NOT NULL
GROUP BY ALL
