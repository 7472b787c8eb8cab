-- One row per order and product that it bought.
SELECT DISTINCT brand, order_id, product_id
FROM order_lines
WHERE order_id <> '' AND product_id <> '' AND line_item_quantity > 0
