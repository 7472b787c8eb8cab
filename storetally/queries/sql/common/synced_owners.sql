-- What each path resolves to after today's catalogue sync.
SELECT brand, if(landing_page_path = '/', '/', rtrim(landing_page_path, '/')) AS path_key,
    CAST(product_id AS VARCHAR) AS product_id, title AS product_title, product_type
FROM synced_mapping
QUALIFY row_number() OVER (PARTITION BY brand, path_key ORDER BY last_synced_at DESC, length(landing_page_path)) = 1
