WITH centred AS (
    SELECT brand, product_id, ln(line_item_price) - avg(ln(line_item_price)) OVER product AS price,
        ln(line_item_quantity) - avg(ln(line_item_quantity)) OVER product AS quantity
    FROM order_lines
    SEMI JOIN (SELECT brand, CAST(product_id AS VARCHAR) AS product_id FROM product_mapping) USING (brand, product_id)
    WHERE line_item_price > 0 AND line_item_quantity > 0
    WINDOW product AS (PARTITION BY brand, product_id)
    QUALIFY count(DISTINCT line_item_price) OVER product > 1
)
SELECT brand, products, line_count, if(abs(slope) < 1e-9, 0, slope) AS elasticity
FROM (
    SELECT brand, count(DISTINCT product_id) AS products, count(*) AS line_count,
        sum(price * quantity) / sum(price * price) AS slope
    FROM centred
    GROUP BY ALL
)
