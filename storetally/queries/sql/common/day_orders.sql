-- Distinct orders per product and day.
SELECT brand, created_dt AS date, product_id, count(DISTINCT order_id) AS orders
FROM order_lines
WHERE created_dt IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
