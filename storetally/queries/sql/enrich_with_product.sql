SELECT snapshot_id, brand, report_date AS date, landing_page_path,
    if(overwritten, new_id, product_id) AS product_id, if(overwritten, new_title, product_title) AS product_title,
    overwritten
FROM (
    SELECT s.*, m.product_id AS new_id, m.product_title AS new_title,
        (s.product_id IS NULL OR s.product_title IS NULL) AND m.product_id IS NOT NULL AS overwritten
    FROM session_snapshot s
    LEFT JOIN path_owners m
        ON m.brand = s.brand AND m.path_key = if(landing_page_path = '/', '/', rtrim(landing_page_path, '/'))
)
