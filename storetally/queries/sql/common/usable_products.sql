-- Listed products that have an id and a handle.
SELECT * FROM listed_products WHERE product_id IS NOT NULL AND handle IS NOT NULL
