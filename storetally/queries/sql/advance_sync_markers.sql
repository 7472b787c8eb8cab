SELECT brand, key_name, coalesce(today, key_value) AS key_value,
    today IS NOT NULL AND today IS DISTINCT FROM sync_state.key_value AS changed
FROM sync_state
FULL JOIN (SELECT brand, 'last_product_sync_date' AS key_name, '2025-11-11' AS today FROM todays_syncs)
    USING (brand, key_name)
