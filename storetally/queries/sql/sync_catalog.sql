SELECT * FROM synced_mapping
