WITH RECURSIVE totals AS (
    SELECT brand, count(DISTINCT order_id) AS baskets FROM basket_items GROUP BY ALL
), common AS (
    SELECT * FROM basket_items QUALIFY count(*) OVER (PARTITION BY brand, product_id) >= 5
), subsets AS (
    SELECT brand, order_id, product_id AS products, product_id AS greatest_id, 1 AS set_size FROM common
    UNION ALL
    SELECT brand, order_id, products || ',' || product_id, product_id, set_size + 1
    FROM subsets JOIN common USING (brand, order_id)
    WHERE product_id > greatest_id AND set_size < 4
)
SELECT brand, products, set_size, count(*) AS orders,
    ((2000000 * count(*) + baskets) // nullif(2 * baskets, 0) * 0.0001)::DECIMAL(18, 4) AS support_pct
FROM subsets JOIN totals USING (brand)
WHERE set_size > 1
GROUP BY brand, products, set_size, baskets
HAVING count(*) >= 5 AND 200 * count(*) >= baskets
