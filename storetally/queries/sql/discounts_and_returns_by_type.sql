WITH types AS (
    SELECT brand, CAST(product_id AS VARCHAR) AS product_id, product_type
    FROM product_mapping
    QUALIFY row_number() OVER (PARTITION BY brand, product_id ORDER BY last_synced_at DESC, mapping_id) = 1
)
SELECT *, (gross_sales - discounts)::DECIMAL(18, 2) AS total_sales,
    if(gross_sales > 0,
        sign(discounts) * ((2000000 * (100 * abs(discounts))::HUGEINT + (100 * gross_sales)::HUGEINT)
            // (200 * gross_sales)::HUGEINT) * 0.0001,
        NULL)::DECIMAL(18, 4) AS discount_pct
FROM (
    SELECT brand, date_trunc('week', date)::DATE AS week_start, coalesce(product_type, 'Unknown') AS product_type,
        sum(units)::BIGINT AS units_sold, sum(if(line_item_quantity < 0, -line_item_quantity, 0))::BIGINT
            AS units_returned,
        sum(coalesce(line_item_price, 0) * units)::DECIMAL(18, 2) AS gross_sales,
        sum(coalesce(line_item_total_discount, 0))::DECIMAL(18, 2) AS discounts
    FROM sales_lines LEFT JOIN types USING (brand, product_id)
    GROUP BY 1, 2, 3
)
