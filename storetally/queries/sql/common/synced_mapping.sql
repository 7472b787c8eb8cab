-- The mapping after today's catalogue sync.
WITH incoming AS (
    SELECT brand, landing_page_path, product_id, status, title, product_type, run_at AS last_synced_at
    FROM synced_products JOIN todays_syncs USING (brand, run_at)
    WHERE brand NOT IN (
        SELECT brand FROM sync_state WHERE key_name = 'last_product_sync_date' AND key_value = '2025-11-11')
    QUALIFY row_number() OVER (PARTITION BY brand, landing_page_path ORDER BY page DESC, position DESC) = 1
)
SELECT * FROM incoming
UNION ALL
SELECT brand, landing_page_path, product_id, status, title, product_type, last_synced_at
FROM stored_mapping ANTI JOIN incoming USING (brand, landing_page_path)
