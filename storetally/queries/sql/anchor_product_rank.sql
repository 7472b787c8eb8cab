WITH RECURSIVE edges AS (
    SELECT brand, a.product_id, b.product_id AS other,
        count(*) / sum(count(*)) OVER (PARTITION BY brand, a.product_id) AS part
    FROM basket_items a JOIN basket_items b USING (brand, order_id)
    WHERE a.product_id <> b.product_id
    GROUP BY 1, 2, 3
), scores AS (
    SELECT brand, product_id, count(*) AS neighbours, 1 / count(*) OVER (PARTITION BY brand) AS score,
        count(*) OVER (PARTITION BY brand) AS products, 0 AS step
    FROM edges
    GROUP BY brand, product_id
    UNION ALL
    SELECT brand, other, count(*), 0.15 / products + 0.85 * sum(score * part), products, step + 1
    FROM scores JOIN edges USING (brand, product_id)
    WHERE step < 20
    GROUP BY brand, other, products, step
)
SELECT brand, product_id, neighbours, score FROM scores WHERE step = 20
