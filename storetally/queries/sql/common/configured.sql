-- Brands that have every required setting.
SELECT * FROM brands WHERE shop_name <> '' AND api_version <> '' AND db_database <> ''
