-- Snapshot rows without their stored product, null counts as 0.
SELECT * EXCLUDE (report_date, product_id, product_title, sessions, sessions_with_cart_additions),
    report_date AS date, coalesce(sessions, 0) AS visit_count, coalesce(sessions_with_cart_additions, 0) AS cart_count,
    if(landing_page_path = '/', '/', rtrim(landing_page_path, '/')) AS path_key
FROM session_snapshot
