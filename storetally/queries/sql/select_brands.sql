SELECT selection, brand, brand_index, coalesce(nullif(brand_name, ''), upper(brand)) AS brand_name,
    (SELECT count(*) FROM store_sessions WHERE brand = covered.brand) AS session_rows,
    (SELECT count(*) FROM order_lines WHERE brand = covered.brand) AS order_line_rows
FROM (
    SELECT 'all' AS selection, * FROM configured
    UNION ALL
    (SELECT 'one', * FROM configured ORDER BY brand_index DESC, brand DESC LIMIT 1)
) covered
