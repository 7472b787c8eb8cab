-- Orders, units and net sales per product and hour.
SELECT brand, date, hour, product_id, max(line_item) AS product_title, count(DISTINCT order_id) AS orders,
    sum(units)::BIGINT AS units_sold, sum(net)::DECIMAL(18, 2) AS total_sales
FROM sales_lines
WHERE hour BETWEEN 0 AND 23
GROUP BY ALL
