WITH wanted AS (
    SELECT *, unnest((SELECT list(date) FROM season_days)) AS date
    FROM (SELECT brand, unnest(['daily_dims', 'hourly_dims', 'hourly_totals']) AS report FROM configured)
), judged AS (
    SELECT brand, report, date,
        CASE WHEN tried IS NULL THEN 'never_fetched' WHEN run_at IS NULL THEN 'incomplete'
            WHEN run_at + INTERVAL 330 MINUTE < date + INTERVAL 1 DAY THEN 'early' END AS reason
    FROM wanted
    LEFT JOIN (SELECT DISTINCT brand, report, report_date AS date, true AS tried FROM report_pages)
        USING (brand, report, date)
    LEFT JOIN chosen_fetches USING (brand, report, date)
)
SELECT brand, report, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days, reason
FROM (SELECT *, date - (row_number() OVER (PARTITION BY brand, report, reason ORDER BY date))::INT AS run FROM judged)
WHERE reason IS NOT NULL
GROUP BY brand, report, reason, run
