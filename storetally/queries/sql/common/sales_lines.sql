-- Order lines that name a day, an order and a product.
SELECT *, created_dt AS date, created_hr AS hour, greatest(coalesce(line_item_quantity, 0), 0) AS units,
    coalesce(line_item_price, 0) * units - coalesce(line_item_total_discount, 0) AS net
FROM order_lines
WHERE created_dt IS NOT NULL AND order_id IS NOT NULL AND product_id <> ''
