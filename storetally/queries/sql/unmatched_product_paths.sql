WITH unmatched AS (
    SELECT brand, landing_page_path, count(*) AS sessions,
        lower(rtrim(split_part(landing_page_path, '?', 1), '/ ')) AS typed
    FROM visits ANTI JOIN path_owners USING (brand, path_key)
    WHERE starts_with(landing_page_path, '/products/')
    GROUP BY brand, landing_page_path
), compared AS (
    -- DuckDB counts edits in bytes, so both paths are first respelled with one byte for each character they use.
    SELECT u.brand, u.landing_page_path, m.landing_page_path AS suggested_path, product_id,
        array_to_string(list_distinct(string_split(typed || suggested_path, '')), '') AS used,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes,
        levenshtein(translate(typed, used, bytes), translate(suggested_path, used, bytes))::INT AS distance
    FROM unmatched u JOIN product_mapping m ON m.brand = u.brand AND levenshtein(typed, m.landing_page_path) <= 8
)
SELECT brand, landing_page_path, sessions, suggested_path, distance, product_id
FROM unmatched LEFT JOIN (SELECT * FROM compared WHERE distance <= 2) USING (brand, landing_page_path)
QUALIFY row_number() OVER (PARTITION BY brand, landing_page_path ORDER BY distance, suggested_path, product_id) = 1
