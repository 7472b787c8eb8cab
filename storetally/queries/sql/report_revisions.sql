WITH counted AS (
    SELECT brand, date, report, run_at, sessions
    FROM report_rows JOIN whole_fetch_pages USING (brand, date, report, run_at, page_offset, attempt)
    WHERE sessions + sessions_with_cart_additions IS NOT NULL
        AND (hour IS NOT NULL OR report NOT IN ('hourly_dims', 'hourly_totals'))
    QUALIFY report <> 'hourly_totals'
        OR row_number() OVER (
            PARTITION BY brand, date, report, run_at, hour ORDER BY page_offset DESC, position DESC) = 1
    UNION ALL
    SELECT brand, date, report, run_at, 0 FROM whole_fetch_pages
), totals AS (
    SELECT brand, date, report, run_at, sum(sessions)::BIGINT AS sessions FROM counted GROUP BY ALL
), revised AS (
    SELECT *, lag(sessions) OVER (PARTITION BY brand, date, report ORDER BY run_at) AS previous_sessions FROM totals
)
SELECT *,
    (sign(sessions - previous_sessions) * 0.0001
        * ((2000000 * abs(sessions - previous_sessions) + previous_sessions) // nullif(2 * previous_sessions, 0))
    )::DECIMAL(18, 4) AS change_pct,
    (CAST(run_at + INTERVAL 330 MINUTE AS DATE) - date)::INT AS days_later
FROM revised
WHERE previous_sessions IS NOT NULL
