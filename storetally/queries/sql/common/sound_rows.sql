-- Rows of the chosen fetches whose hours and counts can be trusted.
SELECT report_rows.* RENAME (sessions AS visit_count, sessions_with_cart_additions AS cart_count),
    if(landing_page_path = '/', '/', rtrim(landing_page_path, '/')) AS path_key
FROM report_rows
JOIN whole_fetch_pages USING (brand, date, report, run_at, page_offset, attempt)
JOIN chosen_fetches USING (brand, date, report, run_at)
WHERE sessions IS NOT NULL AND sessions_with_cart_additions IS NOT NULL
    AND (hour IS NOT NULL OR report NOT IN ('hourly_totals', 'hourly_dims'))
