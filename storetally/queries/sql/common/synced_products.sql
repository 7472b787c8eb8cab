-- Usable products of complete syncs.
SELECT usable_products.* FROM usable_products JOIN whole_sync_pages USING (brand, run_at, page, attempt)
