WITH RECURSIVE requested AS (
    SELECT brand, date, unnest(['daily_dims', 'hourly_dims', 'hourly_totals']) AS report
    FROM configured CROSS JOIN season_days
), asked AS (
    SELECT brand, date, report, max(run_at) AS run_at, 0 AS page_offset, 1 AS attempt
    FROM report_responses GROUP BY brand, date, report
    UNION ALL
    SELECT brand, date, report, run_at, page_offset + if(class = 'ok', 1000, 0), if(class = 'ok', 1, attempt + 1)
    FROM asked JOIN report_responses USING (brand, date, report, run_at, page_offset, attempt)
    WHERE (class = 'throttled' AND (attempt < 8 OR report = 'hourly_dims')) OR (class = 'ok' AND len(entries) >= 1000)
), fetched AS (
    SELECT brand, date, report, bool_or(class = 'ok' AND len(entries) < 1000) AS is_whole, count(*) AS used
    FROM asked JOIN report_responses USING (brand, date, report, run_at, page_offset, attempt)
    GROUP BY ALL
), accepted AS (
    SELECT brand, date, report, sessions
    FROM asked JOIN report_rows USING (brand, date, report, run_at, page_offset, attempt)
    WHERE sessions IS NOT NULL AND sessions_with_cart_additions IS NOT NULL
        AND (report = 'daily_dims' OR hour IS NOT NULL) AND (report = 'hourly_totals' OR landing_page_path <> '')
    QUALIFY report <> 'hourly_totals'
        OR row_number() OVER (PARTITION BY brand, date, report, hour ORDER BY page_offset DESC, position DESC) = 1
), totals AS (
    SELECT brand, date, report, true AS loaded, count(*) AS row_total, sum(sessions) AS visit_total
    FROM accepted GROUP BY brand, date, report
    UNION ALL
    SELECT brand, date, 'daily_dims', false, count(*), sum(visit_count) FROM stored_facts GROUP BY brand, date
)
SELECT brand, date, report, loaded, requests,
    if(loaded AND report = 'hourly_totals', 24, coalesce(row_total, 0)) AS stored_rows,
    coalesce(visit_total, 0)::BIGINT AS sessions
FROM (
    SELECT brand, date, report, coalesce(is_whole, false) AS loaded, coalesce(used, 0) AS requests
    FROM requested LEFT JOIN fetched USING (brand, date, report)
)
LEFT JOIN totals USING (brand, date, report, loaded)
