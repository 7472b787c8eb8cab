-- The newest stored mapping row of each brand and exact path.
SELECT * FROM product_mapping
QUALIFY row_number() OVER (PARTITION BY brand, landing_page_path ORDER BY last_synced_at DESC, mapping_id) = 1
