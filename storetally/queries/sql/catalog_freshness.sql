WITH latest AS (
    SELECT brand, max(run_at) AS last_complete_at,
        (DATE '2025-11-11' - CAST(max(run_at) + INTERVAL 330 MINUTE AS DATE))::INT AS age_days
    FROM whole_sync_pages
    WHERE run_at < TIMESTAMP '2025-11-11 18:30:00'
    GROUP BY brand
), markers AS (
    SELECT brand, key_value AS marker FROM sync_state WHERE key_name = 'last_product_sync_date'
)
SELECT brand, marker, last_complete_at, age_days,
    CASE
        WHEN age_days = 0 THEN 'fresh'
        WHEN marker = '2025-11-11' THEN 'false_marker'
        WHEN age_days IS NULL THEN 'never_synced'
        ELSE 'stale'
    END AS verdict
FROM configured LEFT JOIN markers USING (brand) LEFT JOIN latest USING (brand)
