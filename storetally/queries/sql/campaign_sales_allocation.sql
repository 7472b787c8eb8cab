WITH traffic AS (
    SELECT brand, date, product_id, coalesce(nullif(utm_campaign, ''), '(none)') AS campaign, count(*) AS landed,
        count(*) / sum(count(*)) OVER (PARTITION BY brand, date, product_id) AS part
    FROM product_visits
    GROUP BY 1, 2, 3, 4
), sales AS (
    SELECT brand, date, product_id, count(DISTINCT order_id) AS orders, sum(net) AS net FROM sales_lines GROUP BY ALL
)
SELECT brand, date, coalesce(campaign, '(none)') AS utm_campaign, coalesce(sum(landed), 0)::BIGINT AS sessions,
    coalesce(sum(orders * coalesce(part, 1)), 0) AS allocated_orders,
    coalesce(sum(net * coalesce(part, 1)), 0) AS allocated_sales
FROM traffic FULL JOIN sales USING (brand, date, product_id)
GROUP BY ALL
