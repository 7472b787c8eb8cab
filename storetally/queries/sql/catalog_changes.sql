WITH steps AS (
    SELECT brand, run_at, lag(run_at) OVER (PARTITION BY brand ORDER BY run_at) AS previous
    FROM whole_sync_pages
    WHERE page = 1
    QUALIFY previous IS NOT NULL
), listed AS (
    SELECT * FROM synced_products
    QUALIFY row_number() OVER (PARTITION BY brand, run_at, product_id ORDER BY page DESC, position DESC) = 1
), was AS (
    SELECT listed.* REPLACE (steps.run_at AS run_at)
    FROM listed JOIN steps ON steps.brand = listed.brand AND steps.previous = listed.run_at
), became AS (
    SELECT listed.* FROM listed JOIN steps USING (brand, run_at)
)
SELECT brand, run_at, product_id,
    CASE WHEN was.handle IS NULL THEN 'added' WHEN became.handle IS NULL THEN 'removed' ELSE 'changed' END AS change,
    if(change = 'changed', concat_ws(',',
        if(was.handle IS DISTINCT FROM became.handle, 'handle', NULL),
        if(was.product_type IS DISTINCT FROM became.product_type, 'product_type', NULL),
        if(was.status IS DISTINCT FROM became.status, 'status', NULL),
        if(was.title IS DISTINCT FROM became.title, 'title', NULL)), NULL) AS changed_fields,
    was.handle AS old_handle, became.handle AS new_handle
FROM was FULL JOIN became USING (brand, run_at, product_id)
WHERE changed_fields IS DISTINCT FROM ''
