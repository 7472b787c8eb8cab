-- The one mapping row that each path, without trailing slashes, resolves to.
SELECT brand, if(landing_page_path = '/', '/', rtrim(landing_page_path, '/')) AS path_key,
    product_id AS catalog_id, CAST(product_id AS VARCHAR) AS product_id, title AS product_title, product_type, status
FROM product_mapping
QUALIFY row_number() OVER (
    PARTITION BY brand, path_key ORDER BY last_synced_at DESC, length(landing_page_path), mapping_id) = 1
