SELECT brand, order_id, created_dt, created_hr, product_id, line_item,
    line_item_quantity, line_item_price, line_item_total_discount
FROM order_lines
WHERE created_dt BETWEEN DATE '2025-11-01' AND DATE '2025-11-07'
