WITH sales AS (
    SELECT brand, date_trunc('week', date)::DATE AS week_start, product_id,
        sum(net)::DECIMAL(18, 2) AS total_sales, count(DISTINCT order_id) AS orders
    FROM sales_lines
    GROUP BY ALL
), traffic AS (
    SELECT brand, date_trunc('week', date)::DATE AS week_start, product_id, count(*) AS landed
    FROM product_visits
    GROUP BY ALL
)
SELECT brand, week_start,
    (row_number() OVER (PARTITION BY brand, week_start ORDER BY total_sales DESC, product_id))::INT AS position,
    product_id, total_sales, orders, previous_sales, coalesce(landed, 0) AS sessions
FROM sales
LEFT JOIN (SELECT brand, week_start + 7 AS week_start, product_id, total_sales AS previous_sales FROM sales)
    USING (brand, week_start, product_id)
LEFT JOIN traffic USING (brand, week_start, product_id)
QUALIFY position <= 10
