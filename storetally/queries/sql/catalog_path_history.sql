WITH holders AS (
    SELECT brand, landing_page_path, run_at, arg_max(product_id, (page, position)) AS product_id
    FROM synced_products
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY brand, landing_page_path ORDER BY run_at)
        - row_number() OVER (PARTITION BY brand, landing_page_path, product_id ORDER BY run_at) AS run
    FROM holders
)
SELECT brand, landing_page_path, min(run_at) AS valid_from,
    lead(min(run_at)) OVER (PARTITION BY brand, landing_page_path ORDER BY min(run_at)) AS valid_to,
    product_id, count(*) AS syncs
FROM numbered
GROUP BY brand, landing_page_path, product_id, run
