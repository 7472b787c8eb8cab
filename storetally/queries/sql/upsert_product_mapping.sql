WITH incoming AS (
    SELECT brand, landing_page_path, product_id, status, title, product_type, run_at AS last_synced_at
    FROM usable_products
    QUALIFY row_number() OVER (
        PARTITION BY brand, landing_page_path ORDER BY run_at DESC, page DESC, attempt DESC, position DESC) = 1
)
SELECT incoming.*, if(mapping_id IS NULL, 'inserted', 'updated') AS action
FROM incoming LEFT JOIN stored_mapping USING (brand, landing_page_path)
UNION ALL
SELECT brand, landing_page_path, product_id, status, title, product_type, last_synced_at, 'kept'
FROM stored_mapping ANTI JOIN incoming USING (brand, landing_page_path)
