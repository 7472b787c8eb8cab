WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY brand, product_id) AS orders,
        count(DISTINCT order_id) OVER (PARTITION BY brand) AS baskets
    FROM basket_items
)
SELECT brand, a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) / a.orders AS confidence, count(*) * a.baskets / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b USING (brand, order_id)
WHERE a.product_id < b.product_id
GROUP BY brand, a.product_id, b.product_id, a.orders, b.orders, a.baskets
HAVING count(*) >= 2
