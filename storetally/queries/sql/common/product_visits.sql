-- Counted visits that landed on a mapped product.
SELECT * FROM visits JOIN path_owners USING (brand, path_key)
