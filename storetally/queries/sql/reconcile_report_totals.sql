WITH counted AS (
    SELECT * FROM sound_rows
    QUALIFY report <> 'hourly_totals'
        OR row_number() OVER (PARTITION BY brand, date, report, hour ORDER BY page_offset DESC, position DESC) = 1
)
SELECT brand, date,
    (sum(coalesce(visit_count, 0)) FILTER (report = 'daily_dims'))::BIGINT AS daily_sessions,
    (sum(coalesce(visit_count, 0)) FILTER (report = 'hourly_dims'))::BIGINT AS hourly_sessions,
    (sum(coalesce(visit_count, 0)) FILTER (report = 'hourly_totals'))::BIGINT AS summary_sessions,
    CASE WHEN daily_sessions + hourly_sessions + summary_sessions IS NULL THEN 'incomplete'
        WHEN daily_sessions = hourly_sessions AND summary_sessions >= daily_sessions THEN 'consistent'
        ELSE 'mismatch' END AS verdict
FROM chosen_fetches LEFT JOIN counted USING (brand, date, report)
WHERE report IN ('daily_dims', 'hourly_dims', 'hourly_totals')
GROUP BY brand, date
