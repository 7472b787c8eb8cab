-- Every product of every ok catalogue response.
SELECT brand, run_at, page, attempt, position, CAST(entry ->> 'id' AS BIGINT) AS product_id,
    nullif(entry ->> 'handle', '') AS handle, '/products/' || handle AS landing_page_path,
    nullif(entry ->> 'status', '') AS status, nullif(entry ->> 'title', '') AS title,
    nullif(entry ->> 'product_type', '') AS product_type
FROM (
    SELECT brand, run_at, page, attempt,
        unnest(entries) AS entry, CAST(generate_subscripts(entries, 1) - 1 AS INT) AS position
    FROM catalog_responses
    WHERE ok
)
