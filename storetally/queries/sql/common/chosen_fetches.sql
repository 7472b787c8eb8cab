-- The latest complete fetch of each brand, day and report.
SELECT brand, date, report, max(run_at) AS run_at FROM whole_fetch_pages GROUP BY ALL
