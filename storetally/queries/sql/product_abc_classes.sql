WITH sales AS (
    SELECT brand, product_id, sum(net)::DECIMAL(18, 2) AS total_sales, (100 * sum(net))::HUGEINT AS cents
    FROM sales_lines
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER best_first)::INT AS position, sum(cents) OVER best_first AS so_far,
        sum(cents) OVER (PARTITION BY brand) AS total
    FROM sales
    WHERE cents > 0
    WINDOW best_first AS (PARTITION BY brand ORDER BY cents DESC, product_id)
)
SELECT brand, product_id, total_sales, position,
    ((2000000 * so_far + total) // nullif(2 * total, 0) * 0.0001)::DECIMAL(18, 4) AS cumulative_share_pct,
    CASE
        WHEN 100 * (so_far - cents) < 80 * total THEN 'A'
        WHEN 100 * (so_far - cents) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
