SELECT brand,
    CASE WHEN created_dt IS NULL THEN 'no_date' WHEN order_id IS NULL THEN 'no_order'
        WHEN coalesce(product_id, '') = '' THEN 'no_product'
        WHEN created_hr IS NULL OR created_hr NOT BETWEEN 0 AND 23 THEN 'bad_hour' ELSE 'accepted' END AS verdict,
    count(*) AS line_count, count(*) - count(DISTINCT line) AS repeated_lines,
    count(*) FILTER (line_item_quantity < 0) AS return_lines,
    sum(coalesce(line_item_price, 0) * greatest(coalesce(line_item_quantity, 0), 0)
        - coalesce(line_item_total_discount, 0))::DECIMAL(18, 2) AS total_sales
FROM order_lines line
GROUP BY ALL
